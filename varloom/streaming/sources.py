"""Helpers for reading tables as streams and running streaming queries."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from varloom.schemas import Schema, to_ddl
from varloom.sources.tables import INPUT_SCHEMAS, InputTables
from varloom.storage import new_scratch_path


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: Schema, files_per_batch: int | None = None
) -> DataFrame:
    """Read existing and newly arriving Parquet files in a directory as a stream."""
    reader = spark.readStream.schema(to_ddl(schema))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def replay_table_as_stream(
    inputs: InputTables, table_name: str, n_batches: int = 3
) -> DataFrame:
    """Replay a stored table in approximately ``n_batches`` micro-batches to backfill a streaming job.

    The file source consumes whole files, so a table with too few is first copied to scratch space as smaller files.
    """
    spark = inputs.spark
    source_dir = inputs.path(table_name)
    df = inputs[table_name]
    n_files = len(df.inputFiles())
    if n_files < n_batches:
        source_dir = new_scratch_path(spark, table_name)
        df.write.option("maxRecordsPerFile", math.ceil(df.count() / n_batches)).parquet(
            source_dir
        )
        n_files = len(spark.read.schema(df.schema).parquet(source_dir).inputFiles())
    return read_parquet_stream(
        spark, source_dir, INPUT_SCHEMAS[table_name], math.ceil(n_files / n_batches)
    )


def start(
    writer: DataStreamWriter, output_dir: str, keep_running: bool
) -> StreamingQuery:
    """Start a streaming query, checkpointing under ``output_dir`` so that it resumes after a restart.

    Unless ``keep_running`` is set, the query stops after processing all available data. Its state is partitioned by
    the session's shuffle partition count, which cannot change once the checkpoint exists.
    """
    writer = writer.option("checkpointLocation", f"{output_dir}/checkpoint")
    return (writer if keep_running else writer.trigger(availableNow=True)).start()


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate, raising the exception of the first that fails."""
    active_queries = list(queries)
    while active_queries:
        active_queries = [
            query for query in active_queries if not query.awaitTermination(timeout=1)
        ]
