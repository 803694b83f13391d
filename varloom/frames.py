"""Small DataFrame helpers used throughout the package."""

import math
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from varloom.schemas import Schema
from varloom.storage import new_scratch_path, temporary_folder

ROWS_PER_TASK = 500_000


def to_named_columns(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns aliased by their keyword names."""
    return [expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def with_columns(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns. An expression may reference new columns listed before it."""
    return rows.withColumns({name: expr(sql) for name, sql in expressions.items()})


def with_columns_no_pushdown(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add expensive columns while blocking pushdown of downstream filters on them.

    Catalyst pushes a filter below a projection by inlining the projected expressions into the predicate, which
    evaluates them again. It cannot inline the output of a generator.
    """
    fields = ", ".join(f"{sql} AS `{name}`" for name, sql in expressions.items())
    return rows.selectExpr("*", f"inline(array(struct({fields})))")


def aggregate_by(rows: DataFrame, keys: list[str], /, **aggregates: str) -> DataFrame:
    """Group by ``keys`` and compute named SQL aggregates."""
    return rows.groupBy(*keys).agg(*to_named_columns(**aggregates))


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def single_row_df(spark: SparkSession, /, **expressions: str) -> DataFrame:
    """Create a single-row DataFrame from constant SQL expressions."""
    return spark.range(1, numPartitions=1).select(*to_named_columns(**expressions))


def empty(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame with ``schema`` that the optimizer recognizes as an empty relation."""
    return single_row_df(
        spark, **{name: f"CAST(NULL AS {dtype})" for name, dtype in schema.items()}
    ).limit(0)


def ensure_parallelism(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition to the default parallelism if the input has fewer partitions. Other inputs are not shuffled."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism, *keys)
        if rows.rdd.getNumPartitions() < parallelism
        else rows
    )


def target_partition_count(spark: SparkSession, n_rows: int) -> int:
    """Return a partition count that uses every core, with at most about ``ROWS_PER_TASK`` narrow rows per partition."""
    return max(math.ceil(n_rows / ROWS_PER_TASK), spark.sparkContext.defaultParallelism)


def repartition_by_salted_range(rows: DataFrame, *keys: str) -> DataFrame:
    """Range-partition by ``keys`` plus a salt, so that a skewed key can span several partitions.

    The salt is the source partition ID, which unlike a random number is stable across task retries.
    """
    return (
        with_columns(rows, _origin="spark_partition_id()")
        .repartitionByRange(*keys, "_origin")
        .drop("_origin")
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared scratch storage and read them back, which truncates lineage and survives executor loss."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` for the duration of a ``with`` block, deleting the temporary files on exit."""
    with temporary_folder(rows.sparkSession, "rows") as folder:
        rows.write.parquet(f"{folder.path}/rows")
        yield rows.sparkSession.read.schema(rows.schema).parquet(f"{folder.path}/rows")


def materialize_with_metrics(
    rows: DataFrame, /, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and also return SQL aggregates over all rows, observed in the same pass."""
    observation = Observation()
    return (
        materialize(rows.observe(observation, *to_named_columns(**aggregates))),
        observation.get,
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
