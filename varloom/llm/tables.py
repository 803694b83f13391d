"""Schemas and readers for a corpus's Parquet tables, and helpers for building training examples from them."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from varloom.operators.joins import LookupTable
from varloom.session import apply_defaults
from varloom.sources.tables import read_table

SCHEMAS = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "labels": {"doc_id": "bigint", "quality": "int", "toxic": "int"},
    "benchmark": {"item_id": "bigint", "text": "string"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
}


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``{folder}/{name}.parquet`` with its declared schema."""
    return read_table(
        apply_defaults(spark), f"{folder.rstrip('/')}/{name}.parquet", SCHEMAS[name]
    )


def held_out(n_folds: int) -> Column:
    """Return a predicate for the one fold in ``n_folds`` held out from training. Null ids are always held out."""
    return expr(f"coalesce(crc32(CAST(doc_id AS STRING)) % {n_folds} = 0, true)")


def build_labelled_examples(
    docs: DataFrame, labels: DataFrame, label_col: str
) -> DataFrame:
    """Return ``doc_id, text, label`` for the documents whose ``label_col`` in ``labels`` is 0 or 1.

    Labels are deduplicated, and documents with conflicting labels are dropped.
    """
    valid_labels_df = labels.selectExpr(
        "doc_id", f"CAST(`{label_col}` AS INT) AS label"
    ).where("label IN (0, 1)")
    label_range_df = valid_labels_df.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    lookup = LookupTable(
        label_range_df.where("label = highest").drop("highest"), ["doc_id"]
    )
    return lookup.attach(docs.select("doc_id", "text"), "label")


def collect_bounded_sample(
    labelled_df: DataFrame,
    n_rows: int,
    max_rows: int,
    featurize: Callable[[DataFrame], DataFrame],
) -> pa.Table:
    """Collect a deterministic sample of at most ``max_rows`` of the ``n_rows`` examples.

    The sample does not depend on row order or partitioning. ``featurize`` must map examples to rows of bounded size
    that retain ``doc_id``. It runs only on a slightly oversampled subset, before the final limit.
    """
    sample_key = expr("pmod(xxhash64(doc_id), 1000000000000) / 1e12")
    features_df = featurize(
        labelled_df.where(sample_key < 1.1 * max_rows / max(n_rows, 1))
    )
    return (
        features_df.orderBy(sample_key, *features_df.columns).limit(max_rows).toArrow()
    )
