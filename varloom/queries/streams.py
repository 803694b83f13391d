"""Queries that backfill each streaming job by replaying a stored table until the job catches up."""

from pyspark.sql import DataFrame, SparkSession

from varloom.queries.laboratory import QueryContext
from varloom.streaming.genotypes import CarrierAlertStream, VariantSummaryStream
from varloom.streaming.intake import GvcfArrivalStream, QcManifestStream
from varloom.streaming.sources import replay_table_as_stream


def stream_variant_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the variant summary from a stream of genotype imports."""
    ctx = QueryContext(spark, data_dir)
    job = VariantSummaryStream(spark, ctx.output("summary_stream"))
    job.start(replay_table_as_stream(ctx, "genotypes")).awaitTermination()
    return job.read()


def stream_carrier_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit alerts for carriers of rare high-impact variants from a stream of genotype imports."""
    ctx = QueryContext(spark, data_dir)
    job = CarrierAlertStream(spark, ctx.output("alert_stream"))
    job.start(
        replay_table_as_stream(ctx, "genotypes"),
        ctx["population_freqs"],
        ctx["annotations"],
    ).awaitTermination()
    return job.read()


def stream_qc_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the manifest of passing samples from a stream of QC reports."""
    ctx = QueryContext(spark, data_dir)
    job = QcManifestStream(spark, ctx.output("manifest_stream"))
    job.start(replay_table_as_stream(ctx, "stored_files")).awaitTermination()
    return job.read()


def stream_gvcf_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gVCFs as ready as the files and their indexes arrive."""
    ctx = QueryContext(spark, data_dir)
    job = GvcfArrivalStream(spark, ctx.output("arrival_stream"))
    job.start(replay_table_as_stream(ctx, "stored_files")).awaitTermination()
    return job.read()
