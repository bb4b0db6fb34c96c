"""Exact deduplication with Patricia tries.

Texts are partitioned by length and content hash, then inserted in full into compressed radix tries. The hash is only
for routing: two texts are duplicates if they end at the same node, which holds the smallest of their ids.

Each input partition is first deduplicated with a local trie, so a text is shuffled once per partition regardless of
its duplicate count. Rows are inserted sorted by length and hash, i.e. one subtree at a time. Pending subtrees stay in
Spark's sorter, which spills to disk, and completed ones are flushed whenever the trie exceeds its memory budget.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reelhouse.llm.frames import store

MAX_TRIE_BYTES = 16 << 20
_NODE_BYTES = 400

# A row is either a document (id and hash) or a terminal node (the other fields). `node` is their join key.
_ROW_SCHEMA = pa.schema(
    {
        "node": pa.int64(),
        "doc_id": pa.int64(),
        "content_hash": pa.string(),
        "subtree": pa.binary(),
        "key": pa.binary(),
        "owner": pa.int64(),
        "copies": pa.int64(),
    }
)


@dataclass
class Terminal:
    """Aggregated state for one distinct text: its smallest id, its occurrence count and the node ids it represents."""

    subtree: bytes
    owner: int | None = None
    copies: int = 0
    nodes: list[int] = field(default_factory=list)

    def add(self, owner: int | None, copies: int) -> None:
        self.owner = min(
            (candidate for candidate in (self.owner, owner) if candidate is not None),
            default=None,
        )
        self.copies += copies


@dataclass
class _Node:
    label: bytes
    children: dict[int, "_Node"] = field(default_factory=dict)
    terminal: Terminal | None = None


class PatriciaTrie:
    """A radix trie that compresses single-child chains into one labelled edge. `size` is its estimated size in bytes."""

    def __init__(self):
        self._root, self.size = _Node(b""), 0

    def insert(self, key: bytes, subtree: bytes) -> Terminal:
        """Return the terminal for `key`, creating it if the key is new."""
        node, depth = self._root, 0
        while depth < len(key):
            child = node.children.get(key[depth])
            if child is None:
                child = node.children[key[depth]] = _Node(key[depth:])
                self.size += len(child.label) + _NODE_BYTES
            elif not key.startswith(child.label, depth):
                prefix_length = _common_prefix_length(child.label, key[depth:])
                split_node = _Node(
                    child.label[:prefix_length], {child.label[prefix_length]: child}
                )
                child.label = child.label[prefix_length:]
                child = node.children[key[depth]] = split_node
                self.size += _NODE_BYTES
            node, depth = child, depth + len(child.label)
        node.terminal = node.terminal or Terminal(subtree)
        return node.terminal

    def drain(self) -> Iterator[tuple[bytes, Terminal]]:
        """Empty the trie, yielding each key with its terminal."""
        stack, self._root, self.size = [(b"", self._root)], _Node(b""), 0
        while stack:
            key, node = stack.pop()
            if node.terminal:
                yield key, node.terminal
            stack.extend((key + child.label, child) for child in node.children.values())


def sha256(data: Column) -> Column:
    """Return the SHA-256 digest as lower-case hexadecimal. This is the default content hash."""
    return F.sha2(data, 256)


def find_exact_duplicates(
    docs: DataFrame,
    keep: Literal["smallest", "largest"] = "smallest",
    content_hash: Callable[[Column], Column] = sha256,
    trie_bytes: int = MAX_TRIE_BYTES,
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `content_hash` for each row of `docs`.

    Texts are compared byte for byte, with null treated as empty. Each duplicate group keeps its smallest or largest
    id. Repeated rows each count towards `group_size` and get the same `kept` value. A row with a null id is kept only
    if every id in its group is null. Other columns are ignored.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    # Bitwise NOT reverses the sort order of the ids, and applying it again restores them.
    sort_key = F.col if keep == "smallest" else F.bitwise_not
    texts_df = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce("text", F.lit("")).cast("binary").alias("data"),
    )
    keyed_df = texts_df.withColumn(
        "content_hash", content_hash(F.col("data")).cast("string")
    ).withColumns(
        {
            "subtree": F.format_string(
                "%d:%s:", F.octet_length("data"), "content_hash"
            ).cast("binary"),
            "owner": sort_key("doc_id"),
        }
    )
    # A total order keeps task retries deterministic, since other tasks may already have read part of the output.
    sorted_df = keyed_df.sortWithinPartitions("subtree", "owner", "data").withColumn(
        "node", F.monotonically_increasing_id()
    )
    partial_df = sorted_df.mapInArrow(
        partial(_deduplicate_partition, trie_bytes), from_arrow_schema(_ROW_SCHEMA)
    )
    shuffled_df = partial_df.repartition(
        F.coalesce("subtree", F.col("node").cast("string").cast("binary"))
    )
    merged_df = store(
        shuffled_df.sortWithinPartitions("subtree").mapInArrow(
            partial(_merge_terminals, trie_bytes), partial_df.schema
        )
    )
    groups_df = merged_df.where("copies IS NOT NULL").select(
        "node", sort_key("owner").alias("keep_id"), "copies"
    )
    return (
        merged_df.where("copies IS NULL")
        .drop("copies")
        .join(groups_df, "node")
        .selectExpr(
            "doc_id",
            "keep_id",
            "copies AS group_size",
            "doc_id <=> keep_id AS kept",
            "content_hash",
        )
    )


def _deduplicate_partition(
    trie_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per distinct text in the partition, and one row per document with its text's node id."""

    def flush() -> pa.RecordBatch:
        return _to_record_batch(
            [
                {**vars(entry), "key": key, "node": entry.nodes[0]}
                for key, entry in trie.drain()
            ]
        )

    trie, current_subtree = PatriciaTrie(), None
    for batch in batches:
        doc_rows = []
        for row in _rows(batch):
            if row["subtree"] != current_subtree and trie.size > trie_bytes:
                yield flush()
            current_subtree = row["subtree"]
            terminal = trie.insert(current_subtree + row["data"], current_subtree)
            terminal.add(row["owner"], 1)
            terminal.nodes = terminal.nodes or [row["node"]]
            doc_rows.append(
                {
                    "node": terminal.nodes[0],
                    "doc_id": row["doc_id"],
                    "content_hash": row["content_hash"],
                }
            )
        yield _to_record_batch(doc_rows)
    yield flush()


def _merge_terminals(
    trie_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge terminals from all input partitions to get their final owner and count. Document rows pass through."""

    def flush() -> pa.RecordBatch:
        return _to_record_batch(
            [
                {"node": node, "owner": entry.owner, "copies": entry.copies}
                for _, entry in trie.drain()
                for node in entry.nodes
            ]
        )

    trie, current_subtree = PatriciaTrie(), None
    for batch in batches:
        yield batch.filter(batch["key"].is_null()).cast(_ROW_SCHEMA)
        for row in _rows(batch):
            if row["key"] is None:
                continue
            if row["subtree"] != current_subtree and trie.size > trie_bytes:
                yield flush()
            current_subtree = row["subtree"]
            terminal = trie.insert(row["key"], current_subtree)
            terminal.add(row["owner"], row["copies"])
            terminal.nodes.append(row["node"])
    yield flush()


def _rows(batch: pa.RecordBatch, chunk_size: int = 64) -> Iterator[dict]:
    for offset in range(0, batch.num_rows, chunk_size):
        yield from batch.slice(offset, chunk_size).to_pylist()


def _to_record_batch(rows: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, _ROW_SCHEMA)


def _common_prefix_length(left: bytes, right: bytes) -> int:
    length = min(len(left), len(right))
    mismatches = np.frombuffer(left, np.uint8, length) != np.frombuffer(
        right, np.uint8, length
    )
    return int(mismatches.argmax()) if mismatches.any() else length
