"""Corpus-wide totals for high-cardinality hashed keys, without a row per key or a broadcast.

A requester (`asker`) sends its distinct keys and local counts to shards that each own a hash range. A shard sums the
counts and responds to each requester in key order, so responses can omit the keys. Requests and responses are
compressed arrays, one per requester and shard.

With very many shards those arrays would shrink to single keys, so requests are then routed through relays. A relay
merges several requests for one hash range and forwards them to its subranges. Fan-out is capped at 1,024, the work
stays linear in the corpus size, and a hot key shared by every requester is summed by tree aggregation.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.arrays import lengths_to_offsets, mark_run_starts

# Upper limits on the average number of keys per shard or relay, and on the key bits that one hop partitions by.
KEYS_PER_SHARD = 1_500_000
HOP_BITS = 10

REQUEST_SCHEMA = "shard long, asker long, keys binary, counts array<binary>"
_RESPONSE_SCHEMA = (
    "shard long, asker long, totals array<binary>, first binary, n_first long"
)


def pack(values: np.ndarray) -> bytes:
    """Downcast non-negative integers to the narrowest type, split them into byte planes and compress them."""
    downcast = values.astype(
        np.min_scalar_type(int(values.max(initial=0))).newbyteorder("<")
    )
    planes = downcast.view(np.uint8).reshape(-1, downcast.itemsize).T
    return bytes([downcast.itemsize]) + zstandard.compress(planes.tobytes(), 1)


def unpack(packet: bytes) -> np.ndarray:
    """Decode the integers encoded by `pack`."""
    planes = np.frombuffer(zstandard.decompress(packet[1:]), np.uint8).reshape(
        packet[0], -1
    )
    return planes.T.ravel().view(f"<u{packet[0]}")


def pack_sorted(hashes: np.ndarray) -> bytes:
    """Delta-encode and pack sorted hashes, which saves a few bytes per hash."""
    return pack(np.diff(hashes, prepend=np.uint64(0)))


def unpack_sorted(packet: bytes) -> np.ndarray:
    """Decode the hashes encoded by `pack_sorted`."""
    return np.cumsum(unpack(packet), dtype=np.uint64)


@dataclass(frozen=True)
class Exchange:
    """Routes the top `key_bits` of each hash to shards. `depths` holds the prefix length each hop partitions by."""

    depths: tuple[int, ...]
    key_bits: int

    @classmethod
    def sized(cls, num_keys: int, tasks: int, bits_in_shard: int = 64) -> "Exchange":
        """Size an exchange for `num_keys` keys. With fewer `bits_in_shard`, some keys collide and share their totals."""
        shard_bits = max(
            max(num_keys // KEYS_PER_SHARD, 1).bit_length(),
            min((tasks - 1).bit_length(), 8),
        )
        num_hops = math.ceil(shard_bits / HOP_BITS)
        return cls(
            tuple(shard_bits * hop // num_hops for hop in range(1, num_hops + 1)),
            min(shard_bits + bits_in_shard, 64),
        )

    def ask(
        self, asker: int, hashes: np.ndarray, counts: Sequence[np.ndarray]
    ) -> pa.Table:
        """Build `REQUEST_SCHEMA` rows from a requester's distinct hashes and local counts."""
        order = np.argsort(hashes)
        return self._questions(
            0,
            asker,
            hashes[order] >> (64 - self.key_bits),
            [column[order] for column in counts],
        )

    def answer(self, requests_df: DataFrame, hop: int = 0) -> DataFrame:
        """Return one response per request, with its `asker` and `n_first`, the number of keys it is first for."""
        if hop + 1 == len(self.depths):
            return requests_df.groupBy("shard").applyInArrow(
                lambda requests: _RequestAggregator(requests).replies(),
                _RESPONSE_SCHEMA,
            )

        def forward_requests(requests: pa.Table) -> pa.Table:
            aggregator = _RequestAggregator(requests)
            return self._questions(
                hop + 1, requests["relay"][0].as_py(), aggregator.keys, aggregator.sums
            )

        relay_id = F.pmod(
            F.xxhash64("asker", "shard"),
            F.lit(1 << (self.depths[-1] - self.depths[hop])),
        )
        requests_by_relay = requests_df.withColumn("relay", relay_id).groupBy(
            "shard", "relay"
        )
        responses_df = self.answer(
            requests_by_relay.applyInArrow(forward_requests, REQUEST_SCHEMA), hop + 1
        )
        responses_df = responses_df.withColumn(
            "whole", F.shiftright("shard", self.depths[hop + 1] - self.depths[hop])
        )
        return requests_by_relay.cogroup(
            responses_df.groupBy("whole", "asker")
        ).applyInArrow(
            lambda requests, responses: _RequestAggregator(requests).replies(responses),
            _RESPONSE_SCHEMA,
        )

    def _questions(
        self, hop: int, asker: int, keys: np.ndarray, counts: Sequence[np.ndarray]
    ) -> pa.Table:
        shards = (keys >> (self.key_bits - self.depths[hop])).view(np.int64)
        shard_starts = np.flatnonzero(mark_run_starts(shards))
        spans = list(map(slice, shard_starts, [*shard_starts[1:], len(keys)]))
        return pa.table(
            {
                "shard": shards[shard_starts],
                "asker": np.full(len(spans), asker),
                "keys": pa.array(
                    [pack_sorted(keys[span]) for span in spans], pa.binary()
                ),
                "counts": pa.array(
                    [[pack(column[span]) for column in counts] for span in spans],
                    pa.list_(pa.binary()),
                ),
            }
        )


def decode_responses(
    hashes: np.ndarray, responses: pa.Table, num_columns: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the totals of the first `num_columns` counts and a first-requester flag for each hash a requester sent.

    Among the requesters whose first count column is positive for a key, exactly one is flagged as first.
    """
    order = np.argsort(hashes)
    rows = responses.sort_by("shard").to_pylist()
    totals = np.zeros((num_columns, len(hashes)), np.int64)
    is_first = np.zeros(len(hashes), bool)
    for column in range(num_columns):
        totals[column, order] = _unpack_all(row["totals"][column] for row in rows)
    is_first[order] = _unpack_all(row["first"] for row in rows)
    return totals, is_first


class _RequestAggregator:
    """Aggregates the requests to one shard or relay into distinct `keys` and the `sums` of each count column."""

    def __init__(self, requests: pa.Table):
        self._rows = requests.sort_by("asker").to_pylist()
        request_keys = [unpack_sorted(row["keys"]) for row in self._rows]
        self._bounds = lengths_to_offsets([len(keys) for keys in request_keys])
        self.keys, self._kinds = np.unique(
            np.concatenate(request_keys), return_inverse=True
        )
        self._counts = [
            _unpack_all(column)
            for column in zip(*(row["counts"] for row in self._rows))
        ]
        self.sums = [
            np.bincount(self._kinds, column).astype(np.int64) for column in self._counts
        ]

    def replies(self, responses: pa.Table | None = None) -> pa.Table:
        """Build one response per request. A relay takes totals from the next hop's `responses`; a shard uses its sums."""
        totals, owned_keys = (
            (self.sums, slice(None))
            if responses is None
            else decode_responses(self.keys, responses, len(self.sums))
        )
        nonzero_indices = np.flatnonzero(self._counts[0])
        first_indices = np.full(len(self.keys), len(self._kinds))
        np.minimum.at(first_indices, self._kinds[nonzero_indices], nonzero_indices)
        is_first = np.zeros(len(self._kinds) + 1, bool)
        is_first[first_indices[owned_keys]] = True
        spans = list(map(slice, self._bounds[:-1], self._bounds[1:]))
        return pa.table(
            {
                "shard": [row["shard"] for row in self._rows],
                "asker": [row["asker"] for row in self._rows],
                "totals": [
                    [pack(column[self._kinds[span]]) for column in totals]
                    for span in spans
                ],
                "first": [pack(is_first[span]) for span in spans],
                "n_first": [int(is_first[span].sum()) for span in spans],
            }
        )


def _unpack_all(packets: Iterable[bytes]) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.uint8), *map(unpack, packets)])
