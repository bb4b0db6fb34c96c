"""A corpus stored as dictionary-encoded blocks, each covering a few megabytes of text.

Each block can request the corpus-wide counts of its words or n-grams (see `exchange`). The blocks are stored in a
bucketed table, so joining them to the responses shuffles only the responses.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.arrays import iter_slices
from reelhouse.llm.exchange import (
    REQUEST_SCHEMA,
    Exchange,
    pack,
    pack_sorted,
    unpack,
    unpack_sorted,
)
from reelhouse.llm.frames import store
from reelhouse.llm.words import tokenize_whitespace
from reelhouse.scratch import new_scratch_path
from reelhouse.session import shuffle_partitions
from reelhouse.sources.buckets import read_bucketed, write_bucketed

BLOCK_BYTES = 4 << 20

# Four consecutive blocks form a bundle: they share a file and are cogrouped with their responses as one group.
_BUNDLE_BITS = 2
_BLOCK_SCHEMA = "block long, doc_ids array<long>, marks array<boolean>, lengths array<long>, vocabulary binary, words binary"


@dataclass(frozen=True)
class Block:
    """A batch of whole documents. `words` indexes the sorted hashes in `vocabulary`; `lengths` is words per document."""

    number: int
    doc_ids: pa.Array
    marks: np.ndarray
    lengths: np.ndarray
    vocabulary: np.ndarray
    words: np.ndarray


# Maps a block and its previous responses, if any, to distinct hashes and one or more counts per hash.
RequestBuilder = Callable[
    [Block, pa.Table | None], tuple[np.ndarray, Sequence[np.ndarray]]
]


@dataclass(frozen=True)
class BlockedCorpus:
    """Materialized corpus blocks, with token counts (words plus document ends) for all and for marked documents."""

    blocks: DataFrame
    tokens: int
    marked_tokens: int

    @classmethod
    def of(
        cls, docs: DataFrame, mark: Column, block_bytes: int = BLOCK_BYTES
    ) -> "BlockedCorpus":
        """Tokenize `docs` and write them as blocks, flagging each document with `mark` (null is treated as false)."""
        marked_df = docs.select(
            F.col("doc_id").cast("long"),
            "text",
            F.coalesce(mark, F.lit(False)).alias("mark"),
        )
        encoded_df = marked_df.mapInArrow(
            partial(_make_blocks, block_bytes), _BLOCK_SCHEMA
        )
        bundled_df = encoded_df.withColumn(
            "bundle", F.shiftright("block", _BUNDLE_BITS)
        )
        spark = docs.sparkSession
        path = new_scratch_path(spark, "blocks")
        num_buckets = min(
            shuffle_partitions(spark),
            int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
        )
        write_bucketed(bundled_df, path, "bundle", num_buckets)
        blocks_df = read_bucketed(spark, path, bundled_df.schema, "bundle", num_buckets)
        return cls(
            blocks_df,
            *blocks_df.selectExpr("inline(arrays_zip(marks, lengths))")
            .selectExpr(
                "zeroifnull(sum(lengths + 1))",
                "zeroifnull(sum(lengths + 1) FILTER (WHERE marks))",
            )
            .first()
        )

    def count(
        self,
        request_builder: RequestBuilder,
        responses: DataFrame | None = None,
        bits_in_shard: int = 64,
    ) -> DataFrame:
        """Materialize the corpus-wide counts that each block requests, given its previous `responses`."""
        exchange = Exchange.sized(
            self.tokens, shuffle_partitions(self.blocks.sparkSession), bits_in_shard
        )

        def build_requests(
            block: Block, previous_responses: pa.Table | None
        ) -> pa.Table:
            return exchange.ask(
                block.number, *request_builder(block, previous_responses)
            )

        def build_initial_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                chunk
                for batch in batches
                for block in _open(batch)
                for chunk in build_requests(block, None).to_batches()
            )

        if responses is None:
            return store(
                exchange.answer(
                    self.blocks.mapInArrow(build_initial_requests, REQUEST_SCHEMA)
                )
            )
        return store(
            exchange.answer(self.apply(build_requests, responses, REQUEST_SCHEMA))
        )

    def apply(
        self,
        func: Callable[[Block, pa.Table], pa.Table],
        responses: DataFrame,
        schema: str,
    ) -> DataFrame:
        """Apply `func` to each block and its responses."""

        def apply_to_bundle(bundle: pa.Table, rows: pa.Table) -> pa.Table:
            results = (
                func(block, rows.filter(pc.equal(rows["asker"], block.number)))
                for block in _open(bundle)
            )
            return pa.concat_tables(results)

        responses_by_bundle = responses.withColumn(
            "addressee", F.shiftright("asker", _BUNDLE_BITS)
        ).groupBy("addressee")
        return (
            self.blocks.groupBy("bundle")
            .cogroup(responses_by_bundle)
            .applyInArrow(apply_to_bundle, schema)
        )


def _make_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    block_ids = count(TaskContext.get().partitionId() << 32)
    for batch in batches:
        for chunk in iter_slices(batch["text"], block_bytes):
            words = tokenize_whitespace(batch["text"][chunk])
            vocabulary, word_indices = np.unique(words.hashes(), return_inverse=True)
            offsets = [0, chunk.stop - chunk.start]
            yield pa.record_batch(
                {
                    "block": [next(block_ids)],
                    "doc_ids": pa.ListArray.from_arrays(
                        offsets, batch["doc_id"][chunk]
                    ),
                    "marks": pa.ListArray.from_arrays(offsets, batch["mark"][chunk]),
                    "lengths": pa.ListArray.from_arrays(offsets, words.counts),
                    "vocabulary": [pack_sorted(vocabulary)],
                    "words": [pack(word_indices)],
                }
            )


def _open(rows: pa.Table | pa.RecordBatch) -> Iterator[Block]:
    for index in range(rows.num_rows):
        doc_ids, marks, lengths = (
            rows[name][index].values for name in ("doc_ids", "marks", "lengths")
        )
        block_id, vocabulary, words = (
            rows[name][index].as_py() for name in ("block", "vocabulary", "words")
        )
        yield Block(
            block_id,
            doc_ids,
            np.asarray(marks),
            np.asarray(lengths),
            unpack_sorted(vocabulary),
            unpack(words).astype(int),
        )
