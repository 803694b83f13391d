"""Checkpointing of intermediate tables to shared storage, for multi-stage jobs with large shuffles."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession

from varloom.frames import to_named_columns
from varloom.llm.blocks import partition_count_for_size
from varloom.storage import Location, new_scratch_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_NARROW_ROWS_PER_FILE = 5_000_000


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup on job completion, unless the session already configures it."""
    if spark.conf.get(_SHUFFLE_CLEANUP_CONF, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP_CONF)


def repartition_for_write(df: DataFrame, n_rows: int) -> DataFrame:
    """Evenly repartition about ``n_rows`` narrow rows to avoid writing one small file per shuffle partition."""
    return df.repartition(
        partition_count_for_size(df.sparkSession, n_rows, _NARROW_ROWS_PER_FILE)
    )


def checkpoint_table(df: DataFrame, folder: Location | None = None) -> DataFrame:
    """Write ``df`` to a new Parquet table and read it back, so that executor loss does not recompute earlier stages.

    The table is written under ``folder`` if given, otherwise under the application's part of ``spark.checkpoint.dir``.
    """
    spark = df.sparkSession
    path = (
        f"{folder.path}/{uuid.uuid4().hex[:12]}"
        if folder
        else new_scratch_path(spark, "rows")
    )
    with _shuffle_cleanup_enabled(spark):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def checkpoint_with_metrics(
    df: DataFrame, folder: Location | None, /, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Run ``checkpoint_table`` and also return SQL aggregates over all rows, computed in the same pass."""
    observation = Observation()
    return (
        checkpoint_table(
            df.observe(observation, *to_named_columns(**aggregates)), folder
        ),
        observation.get,
    )
