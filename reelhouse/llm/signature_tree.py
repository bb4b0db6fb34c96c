"""A signature tree over a bounded number of sets, with a dual-tree traversal for Jaccard similarity search.

Each leaf stores a set's bitmap and size. Each internal node stores the OR of its children's bitmaps and their size
range. These give an upper bound on the overlap of any two sets under a node pair, which is pruned if it is too low.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from reelhouse.llm.arrays import lengths_to_offsets, lengths_to_parent_indices

# Total bit budget for the leaf bitmaps. Beyond it, tokens share bits, and the bounds account for the collisions.
TREE_BITS = 1 << 27
# Maximum number of node pairs, and of 64-bit bitmap words, compared per batch.
_STEP_PAIRS, _STEP_WORDS = 2048, 1 << 18


@dataclass(frozen=True)
class _Level:
    """The nodes at one tree level. `hidden` is the most tokens that any set under a node lost to bit collisions."""

    bitmaps: np.ndarray
    hidden: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    sides: np.ndarray

    def parents(self) -> "_Level":
        group_starts = np.arange(0, len(self.hidden), 2)
        return _Level(
            np.bitwise_or.reduceat(self.bitmaps, group_starts),
            np.maximum.reduceat(self.hidden, group_starts),
            np.minimum.reduceat(self.smallest, group_starts),
            np.maximum.reduceat(self.largest, group_starts),
            np.bitwise_or.reduceat(self.sides, group_starts),
        )


class SignatureTree:
    """A similarity index. Set `i` has `sizes[i]` tokens; `tokens` holds `lengths[i]`, including all shared ones.

    Adjacent sets share nodes, so the input order should keep similar sets together. `sides` assigns each set to join
    side 1, side 2 or both (3), and two sets are compared only if together they cover both sides.
    """

    def __init__(
        self,
        sizes: np.ndarray,
        lengths: np.ndarray,
        tokens: np.ndarray,
        sides: np.ndarray,
        bits: int = TREE_BITS,
    ):
        self._sizes = sizes
        self._tokens = tokens
        self._bounds = lengths_to_offsets(lengths)
        # A token that occurs in only one set cannot contribute to an overlap, so it needs no bit.
        _, token_ids, freqs = np.unique(tokens, return_inverse=True, return_counts=True)
        is_shared = (freqs > 1)[token_ids]
        shared_ids = np.cumsum(freqs > 1)
        width = min(np.count_nonzero(freqs > 1), bits // len(sizes)) // 64 + 1
        set_ids = lengths_to_parent_indices(lengths)[is_shared]
        bit_ids = shared_ids[token_ids[is_shared]] % (64 * width)
        bitmaps = np.zeros((len(sizes), width), np.uint64)
        np.bitwise_or.at(
            bitmaps.ravel(),
            set_ids * width + bit_ids // 64,
            np.uint64(1) << (bit_ids % 64).view(np.uint64),
        )
        shared_counts = np.bincount(set_ids, minlength=len(sizes))
        self._levels = [
            _Level(
                bitmaps,
                shared_counts - _count_bits(bitmaps),
                sizes,
                shared_counts,
                sides,
            )
        ]
        while len(self._levels[-1].hidden) > 1:
            self._levels.append(self._levels[-1].parents())
        self._bit_for_each = np.count_nonzero(freqs > 1) < 64 * width
        self.pairs_tested = 0

    def components(self, threshold: Fraction, initial_labels: np.ndarray) -> np.ndarray:
        """Merge the components in `initial_labels` that are connected by similar sets, keeping the smaller label.

        Node pairs already in the same component are also pruned, to avoid comparing all pairs of near-duplicates.
        """
        labels = initial_labels.copy()
        label_ranges = self._label_spans(labels)

        def spans_multiple_components(
            depth: int, left: np.ndarray, right: np.ndarray
        ) -> np.ndarray:
            min_label, max_label = label_ranges[depth]
            return np.minimum(min_label[left], min_label[right]) != np.maximum(
                max_label[left], max_label[right]
            )

        for left, right in self._candidates(threshold, spans_multiple_components):
            if self._link(labels, left, right, threshold):
                label_ranges = self._label_spans(labels)
        return labels

    def pairs(
        self, threshold: Fraction
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each pair of similar sets once, with its overlap, in batches of bounded size."""
        leaves = self._levels[0].bitmaps
        for left, right in self._candidates(
            threshold, lambda depth, left, right: (left != right) | (depth > 0)
        ):
            if self._bit_for_each:
                overlaps = _count_bits(leaves[left] & leaves[right])
            else:
                overlaps = np.fromiter(
                    map(self._overlap, left, right), np.int64, len(left)
                )
            is_similar = overlaps >= min_required_overlap(
                self._sizes[left] + self._sizes[right], threshold
            )
            if is_similar.any():
                yield left[is_similar], right[is_similar], overlaps[is_similar]

    def _candidates(
        self,
        threshold: Fraction,
        pair_filter: Callable[[int, np.ndarray, np.ndarray], np.ndarray],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate leaf pairs, pruning node pairs that fail `pair_filter` or the overlap bounds."""
        stack = [(len(self._levels) - 1, np.zeros(1, int), np.zeros(1, int))]
        while stack:
            depth, left, right = stack.pop()
            mask = pair_filter(depth, left, right)
            left, right = self._promising(
                self._levels[depth], left[mask], right[mask], threshold
            )
            if depth:
                stack.extend(reversed(list(self._children(depth, left, right))))
            else:
                yield left, right

    def _promising(
        self, level: _Level, left: np.ndarray, right: np.ndarray, threshold: Fraction
    ) -> tuple[np.ndarray, np.ndarray]:
        """Filter node pairs by join side and size range, then by the bitmap upper bound on their overlap."""
        self.pairs_tested += len(left)
        min_overlap = min_required_overlap(
            level.smallest[left] + level.smallest[right], threshold
        )
        covers_both_sides = (level.sides[left] | level.sides[right]) == 3
        mask = covers_both_sides & (
            np.minimum(level.largest[left], level.largest[right]) >= min_overlap
        )
        left = left[mask]
        right = right[mask]
        min_overlap = min_overlap[mask]
        bitmap_overlap = _count_bits(level.bitmaps[left] & level.bitmaps[right])
        mask = (
            bitmap_overlap + np.minimum(level.hidden[left], level.hidden[right])
            >= min_overlap
        )
        return left[mask], right[mask]

    def _children(
        self, depth: int, left: np.ndarray, right: np.ndarray
    ) -> Iterator[tuple]:
        """Yield child pairs in batches of bounded size. Nearby nodes come first, as they are most likely to match."""
        n_nodes, width = self._levels[depth - 1].bitmaps.shape
        left = (2 * left[:, None] + [0, 0, 1, 1]).ravel()
        right = (2 * right[:, None] + [0, 1, 0, 1]).ravel()
        valid = np.flatnonzero((left <= right) & (right < n_nodes))
        valid = valid[np.argsort(right[valid] - left[valid], kind="stable")]
        left = left[valid]
        right = right[valid]
        batch_size = min(_STEP_WORDS // width + 1, _STEP_PAIRS)
        for start in range(0, len(left), batch_size):
            yield depth - 1, left[start : start + batch_size], right[
                start : start + batch_size
            ]

    def _link(
        self,
        labels: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
        threshold: Fraction,
    ) -> bool:
        """Verify candidates by exact overlap and merge their components in place. Return whether any were merged."""
        merged = False
        for pair in zip(left.tolist(), right.tolist()):
            min_label, max_label = sorted(labels[index] for index in pair)
            if min_label != max_label:
                min_overlap = min_required_overlap(
                    self._sizes[pair[0]] + self._sizes[pair[1]], threshold
                )
                if self._overlap(*pair) >= min_overlap:
                    labels[labels == max_label], merged = min_label, True
        return merged

    def _overlap(self, left: int, right: int) -> int:
        sets = (
            self._tokens[self._bounds[index] : self._bounds[index + 1]]
            for index in (left, right)
        )
        return len(np.intersect1d(*sets, assume_unique=True))

    def _label_spans(self, labels: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the minimum and maximum component label under each node, for every level."""
        level_starts = (
            np.arange(0, len(labels), 1 << depth) for depth in range(len(self._levels))
        )
        return [
            (np.minimum.reduceat(labels, starts), np.maximum.reduceat(labels, starts))
            for starts in level_starts
        ]


def min_required_overlap(size_sums: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the overlap two sets need to reach the Jaccard threshold, using exact integer arithmetic."""
    return -(
        -size_sums
        * threshold.numerator
        // (threshold.numerator + threshold.denominator)
    )


def _count_bits(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
