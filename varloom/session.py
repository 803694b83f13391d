"""Spark session settings."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SQL_DEFAULTS = {
    # Let AQE split partitions skewed by hot join keys (control samples, fingerprint variants), even if it adds a shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Allow small partitions: genomic rows compress well and explode per sample or transcript, so size understates cost.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # List per-contig and per-week partitions on the driver, and cap listing parallelism to avoid a task per sample.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "128",
    # The JVM does not JIT-compile methods above this size, which whole-stage codegen can exceed on wide annotation rows.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Cap Arrow batch size: long lines and documents produce large batches whose memory Python workers do not release.
    "spark.sql.execution.arrow.maxBytesPerBatch": "12m",
    # Bases and flags are ASCII, and loading ICU's case tables takes several seconds per executor.
    "spark.sql.icu.caseMappings.enabled": "false",
}


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply ``SQL_DEFAULTS`` to the session without overriding explicit settings."""
    for key, value in SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("varloom").config(
        map={"spark.ui.enabled": "false", **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return apply_defaults(builder.getOrCreate())
