"""Test that each streaming job matches its batch result with out-of-order input and restarts between batches."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import diff_tables, run_sql
from varloom.queries.sql import build_sql_query
from varloom.sinks.tables import Table
from varloom.sources.tables import INPUT_SCHEMAS, InputTables
from varloom.streaming.genotypes import CarrierAlertStream, VariantSummaryStream
from varloom.streaming.intake import GvcfArrivalStream, QcManifestStream
from varloom.streaming.sources import (
    await_all,
    replay_table_as_stream,
    start,
    read_parquet_stream,
)

JOBS = {
    "stream_variant_summary": (VariantSummaryStream, "genotypes"),
    "stream_carrier_alerts": (
        CarrierAlertStream,
        "genotypes",
        "population_freqs",
        "annotations",
    ),
    "stream_qc_manifest": (QcManifestStream, "stored_files"),
    "stream_gvcf_arrivals": (GvcfArrivalStream, "stored_files"),
}


def deliver_micro_batches(source_path: Path, input_dir: Path):
    """Shuffle a table's rows and write them to ``input_dir`` in two batches, yielding the directory after each."""
    table = pq.read_table(source_path)
    input_dir.mkdir()
    for batch_id, row_indices in enumerate(
        np.array_split(np.random.default_rng(0).permutation(len(table)), 2)
    ):
        pq.write_table(table.take(row_indices), input_dir / f"{batch_id}.parquet")
        yield str(input_dir)


@pytest.mark.parametrize("name", JOBS)
def test_result_does_not_depend_on_order_or_restarts(
    spark, awkward_dir, tmp_path, name
):
    job_class, stream_table, *static_tables = JOBS[name]
    inputs = InputTables(spark, awkward_dir)
    for input_dir in deliver_micro_batches(
        Path(inputs.path(stream_table)), tmp_path / "inbox"
    ):
        job = job_class(spark, str(tmp_path / "out"))
        stream_df = read_parquet_stream(spark, input_dir, INPUT_SCHEMAS[stream_table])
        job.start(
            stream_df, *(inputs[table] for table in static_tables)
        ).awaitTermination()
    assert (
        diff_tables(job.read().toArrow(), run_sql(build_sql_query(name), awkward_dir))
        == ""
    )


def test_table_replay_emits_all_rows_across_micro_batches(spark, awkward_dir, tmp_path):
    inputs = InputTables(spark, awkward_dir)
    batch_sizes = []
    writer = replay_table_as_stream(inputs, "genotypes").writeStream.foreachBatch(
        lambda batch_df, _: batch_sizes.append(batch_df.count())
    )
    await_all(start(writer, str(tmp_path), keep_running=False))
    assert len(batch_sizes) == 3 and sum(batch_sizes) == inputs["genotypes"].count()


def test_state_store_uses_configured_shuffle_partitions(spark, awkward_dir, tmp_path):
    session = spark.newSession()
    n_partitions = spark.sparkContext.defaultParallelism + 1
    session.conf.set("spark.sql.shuffle.partitions", n_partitions)
    query = QcManifestStream(session, str(tmp_path)).start(
        replay_table_as_stream(InputTables(session, awkward_dir), "stored_files")
    )
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numShufflePartitions == n_partitions
    assert [path.name for path in tmp_path.glob("manifest/**/*version*")] == [
        "version=000003"
    ]


def test_batch_replay_after_crash_is_idempotent(
    spark, awkward_dir, tmp_path, monkeypatch
):
    original_replace_partitions = Table.replace_partitions

    def publish_then_crash(*args):
        original_replace_partitions(*args)
        raise OSError("lost before the checkpoint")

    *_, input_dir = deliver_micro_batches(
        Path(awkward_dir, "genotypes.parquet"), tmp_path / "inbox"
    )
    job = VariantSummaryStream(spark, str(tmp_path / "out"))
    stream_df = read_parquet_stream(
        spark, input_dir, INPUT_SCHEMAS["genotypes"], files_per_batch=1
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "replace_partitions", publish_then_crash)
        job.start(stream_df).awaitTermination()
    job.start(stream_df).awaitTermination()
    assert (
        diff_tables(
            job.read().toArrow(),
            run_sql(build_sql_query("variant_summary"), awkward_dir),
        )
        == ""
    )
