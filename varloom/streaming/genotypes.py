"""Streaming jobs over variant store imports. Calls can arrive months late, so no watermarks are used."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from varloom.operators.joins import LookupTable
from varloom.operators.rare import MAX_AF, find_rare_high_impact_variants
from varloom.operators.summary import MIN_LAD, filter_carrier_calls
from varloom.plans.variant_store import IncrementalSummary
from varloom.schemas import VARIANT_SCHEMA, VARIANT_KEY
from varloom.sources.tables import read_table
from varloom.streaming.sources import start

ALERTS_SCHEMA = {
    **VARIANT_SCHEMA,
    "sample_id": "string",
    "genes": "array<string>",
    "is_novel": "boolean",
}


class VariantSummaryStream:
    """Incrementally updates the variant summary.

    Each micro-batch is applied as an ``IncrementalSummary`` load. State (one row per variant and sample) is therefore
    stored in Parquet rather than in executor state stores, and replaying a batch after a restart is idempotent.
    """

    def __init__(self, spark: SparkSession, output: str, min_lad: int = MIN_LAD):
        self._output = output
        self._summary = IncrementalSummary(spark, output, min_lad)

    def start(
        self, genotypes_df: DataFrame, keep_running: bool = False
    ) -> StreamingQuery:
        writer = genotypes_df.writeStream.foreachBatch(
            lambda df, batch_id: self._summary.apply(df, f"batch-{batch_id}")
        )
        return start(writer, self._output, keep_running)

    def read(self) -> DataFrame:
        return self._summary.read()


class CarrierAlertStream:
    """Emits one alert per carrier sample for each rare, high-impact variant."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        min_lad: int = MIN_LAD,
        max_af: float = MAX_AF,
    ):
        self._spark = spark
        self._output = output
        self._min_lad = min_lad
        self._max_af = max_af

    def start(
        self,
        genotypes_df: DataFrame,
        frequencies_df: DataFrame,
        annotations_df: DataFrame,
        keep_running: bool = False,
    ) -> StreamingQuery:
        """Start the query. Target variants are computed once per start; state holds only the alerts already emitted."""
        lookup = LookupTable(
            find_rare_high_impact_variants(
                annotations_df, frequencies_df, self._max_af
            ),
            VARIANT_KEY,
        )
        carriers_df = lookup.attach(
            filter_carrier_calls(genotypes_df, self._min_lad), "genes", "is_novel"
        )
        alerts_df = carriers_df.select(*ALERTS_SCHEMA).dropDuplicates(
            [*VARIANT_KEY, "sample_id"]
        )
        writer = alerts_df.writeStream.format("parquet").option(
            "path", f"{self._output}/alerts"
        )
        return start(writer, self._output, keep_running)

    def read(self) -> DataFrame:
        return read_table(self._spark, f"{self._output}/alerts", ALERTS_SCHEMA)
