"""Corpus-wide lookups for high-cardinality keys, on the order of one key per word in the corpus.

Documents are hash-partitioned into blocks of bounded size. Each block sends each of its distinct keys once to the
bucket that owns it and receives the responses in the same order. This limits skew: even a hot key found in a third of
the corpus costs at most one entry per block. A block's requests to a bucket are shuffled as one row of packed arrays.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession

from varloom.llm.arrays import run_offsets, to_blobs

_ROW_BYTES = 16


def partition_count_for_size(
    spark: SparkSession, total_size: int, target_size: int
) -> int:
    """Return a partition count that keeps partitions near ``target_size`` and is high enough to use every core."""
    return max(
        math.ceil(total_size / target_size), 2 * spark.sparkContext.defaultParallelism
    )


@dataclass(frozen=True)
class Blocks:
    """``block, doc_id, text`` rows. Blocks are assigned by content hash, so a retried task sees the same rows."""

    rows: DataFrame
    n_bytes: int

    @classmethod
    def of(cls, docs: DataFrame, block_bytes: int) -> "Blocks":
        texts = docs.selectExpr(
            "CAST(doc_id AS BIGINT) AS doc_id", "coalesce(text, '') AS text"
        )
        n_bytes = texts.selectExpr(
            f"coalesce(sum(octet_length(text) + {_ROW_BYTES}L), 0)"
        ).first()[0]
        n_blocks = partition_count_for_size(docs.sparkSession, n_bytes, block_bytes)
        return cls(
            texts.selectExpr(f"pmod(xxhash64(doc_id, text), {n_blocks}) AS block", "*"),
            n_bytes,
        )

    def grouped(self) -> GroupedData:
        return self.rows.toDF(*self.rows.columns).groupBy("block")


def pack_by_bucket(buckets: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """Return one row per run of equal ``buckets``, with each column's values for that run packed as raw bytes."""
    offsets = run_offsets(buckets)
    packed = {name: to_blobs(values, offsets) for name, values in columns.items()}
    return pa.table({"bucket": buckets[offsets[:-1]].astype(np.int64), **packed})


def requests(block: pa.Table, buckets: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """Build lookup requests with ``pack_by_bucket``, adding the id of the block that receives the responses."""
    rows = pack_by_bucket(buckets, **columns)
    return rows.add_column(0, "block", pa.repeat(block["block"][0], len(rows)))
