"""Streaming jobs over the storage file listing. Listings can arrive weeks late, so no watermarks are used."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from varloom.frames import with_columns, materialized, union_by_name, aggregate_by
from varloom.functions.text import literal
from varloom.operators.manifests import (
    GVCF_SUFFIX,
    INDEX_SUFFIX,
    discover_gvcfs,
    with_gvcf_paths,
)
from varloom.schemas import MANIFEST_SCHEMA, columns
from varloom.sinks.tables import Table
from varloom.sources.qc_reports import parse_qc_reports
from varloom.sources.tables import GVCF_PREFIX, QC_PREFIX, read_table
from varloom.streaming.sources import start

CURRENT_MANIFEST_SCHEMA = {**MANIFEST_SCHEMA, "report": "string"}
READY_GVCFS_SCHEMA = {
    **columns("string", "gvcf", "gvcf_index", "sample_id"),
    "index_lag_seconds": "bigint",
    "stale_index": "boolean",
}


class QcManifestStream:
    """Maintains the manifest of samples that pass QC, using each sample's latest report regardless of arrival order."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        qc_prefix: str = QC_PREFIX,
        gvcf_prefix: str = GVCF_PREFIX,
    ):
        self._output = output
        self._qc_prefix = qc_prefix
        self._gvcf_prefix = gvcf_prefix
        self._manifest = Table(spark, f"{output}/manifest", CURRENT_MANIFEST_SCHEMA)

    def start(self, files_df: DataFrame, keep_running: bool = False) -> StreamingQuery:
        """Start the query. State holds the latest report per sample; each micro-batch emits only its own samples."""
        qc_files_df = files_df.where(f"startswith(path, {literal(self._qc_prefix)})")
        reports_df = parse_qc_reports(qc_files_df).where("sample_id IS NOT NULL")
        latest_df = aggregate_by(
            reports_df,
            ["sample_id"],
            newest="max(struct(modified_at, path, row_no, qc_status))",
        )
        qc_status_df = latest_df.selectExpr(
            "sample_id", "newest.path AS report", "newest.qc_status AS qc_status"
        )
        writer = qc_status_df.writeStream.outputMode("update").foreachBatch(self._apply)
        return start(writer, self._output, keep_running)

    def _apply(self, batch_df: DataFrame, _batch_id: int) -> None:
        with materialized(batch_df) as updates_df:
            unchanged_df = self._manifest.read_or_empty().join(
                updates_df, "sample_id", "left_anti"
            )
            self._manifest.replace(
                union_by_name(
                    unchanged_df,
                    with_gvcf_paths(updates_df.where("qc_status"), self._gvcf_prefix),
                )
            )

    def read(self) -> DataFrame:
        return self._manifest.read_or_empty()


class GvcfArrivalStream:
    """Emits each gVCF once, as soon as both the file and its index have arrived, in either order."""

    def __init__(self, spark: SparkSession, output: str, prefix: str = GVCF_PREFIX):
        self._spark = spark
        self._output = output
        self._prefix = prefix

    def start(self, files_df: DataFrame, keep_running: bool = False) -> StreamingQuery:
        """Start the query. Unmatched gVCFs and indexes are buffered in the state of a stream-stream join."""
        gvcfs_df = discover_gvcfs(
            files_df.where("size_bytes > 0"), self._prefix, "modified_at"
        )
        indexes_df = files_df.where(
            f"startswith(path, {literal(self._prefix)}) AND endswith(path, '{GVCF_SUFFIX}{INDEX_SUFFIX}')"
        ).selectExpr("path AS gvcf_index", "modified_at AS indexed_at")
        ready_df = with_columns(
            gvcfs_df.join(indexes_df, "gvcf_index"),
            index_lag_seconds="(indexed_at - modified_at) DIV INTERVAL '1' SECOND",
            stale_index="indexed_at < modified_at",
        ).select(*READY_GVCFS_SCHEMA)
        writer = ready_df.writeStream.format("parquet").option(
            "path", f"{self._output}/ready"
        )
        return start(writer, self._output, keep_running)

    def read(self) -> DataFrame:
        return read_table(self._spark, f"{self._output}/ready", READY_GVCFS_SCHEMA)
