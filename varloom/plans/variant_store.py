"""Load and incrementally update the variant store and its summary."""

import math

from pyspark.sql import DataFrame, SparkSession

from varloom.frames import (
    with_columns,
    materialized,
    union_by_name,
    aggregate_by,
    target_partition_count,
    run_concurrently,
)
from varloom.functions.text import literal
from varloom.operators import summary
from varloom.operators.genome import Genome
from varloom.operators.joins import LookupTable, semi_join, skew_join
from varloom.operators.normalization import genotype_rows
from varloom.schemas import (
    CALLS_SCHEMA,
    GENOTYPES_SCHEMA,
    REJECTED_LINES_SCHEMA,
    VARIANT_SCHEMA,
    VARIANT_KEY,
    VARIANT_SUMMARY_SCHEMA,
    columns,
)
from varloom.sinks.tables import REGION_EXPR, CommitLog, Table, variant_table
from varloom.sources.vcf import VcfFiles

SAMPLES_PER_GROUP = 500


def import_genotypes(
    files: VcfFiles, genome: Genome | None, store_path: str, other_alt: str = "."
) -> DataFrame:
    """Append calls from cohort VCFs to the ``calls`` table under ``store_path``, and return the full table.

    Files already imported with the same URI and content are skipped, so the result does not depend on how files are
    batched. Invalid lines from every import are appended to the ``rejected`` table.
    """
    calls = variant_table(
        files.spark, f"{store_path}/calls", CALLS_SCHEMA, repartition=False
    )
    commit_log = CommitLog(
        calls, f"{store_path}/files", {"uri": "string", "digest": "bigint"}
    )
    new_files = LookupTable(commit_log.missing(files.inventory()), ["path"])
    n_new, load_id = new_files.table.selectExpr(
        "count(*)", "hex(bit_xor(xxhash64(uri, digest)))"
    ).first()
    if not n_new:
        return calls.read_or_empty()
    if calls.loads():
        files = VcfFiles(new_files.attach(files.lines), new_files.table)
    invalid_lines = files.problems()
    rejected_table = Table(files.spark, f"{store_path}/rejected", REJECTED_LINES_SCHEMA)
    # Commit the calls last so that an interrupted import is retried with the same load ID.
    new_calls, _ = run_concurrently(
        files.spark,
        lambda: genotype_rows(files, genome, other_alt),
        lambda: rejected_table.append(invalid_lines, load_id),
    )
    commit_log.append(new_calls, new_files.table)
    return calls.read()


class LatestCallStore:
    """A variant store that keeps only the latest call per variant and sample.

    It is partitioned by contig and by groups of about ``samples_per_group`` samples first loaded in the same batch.
    New samples go to new partitions, and reloading a sample rewrites only its group's partitions. The cost of an
    upsert therefore scales with the batch rather than the size of the store.
    """

    def __init__(
        self, spark: SparkSession, root: str, samples_per_group: int = SAMPLES_PER_GROUP
    ):
        self._samples_per_group = samples_per_group
        self._groups = Table(
            spark,
            f"{root}/_sample_groups",
            {"sample_id": "string", "sample_group": "int"},
        )
        schema = GENOTYPES_SCHEMA | {"sample_group": "int"}
        self.table = Table(
            spark,
            root,
            schema,
            ["sample_group", "chr"],
            VARIANT_KEY[1:],
            repartition=False,
        )

    def _assign_groups(self, batch: DataFrame) -> None:
        assignments = self._groups.read_or_empty()
        with materialized(
            batch.select("sample_id")
            .distinct()
            .join(assignments, "sample_id", "left_anti")
        ) as new_samples:
            agg_exprs = (
                "count_if(sample_group IS NULL)",
                "coalesce(max(sample_group) + 1, 0)",
            )
            n_new, next_group_id = (
                union_by_name(assignments, new_samples).selectExpr(*agg_exprs).first()
            )
            if n_new:
                group_expr = f"{next_group_id} + pmod(hash(sample_id), {math.ceil(n_new / self._samples_per_group)})"
                self._groups.append(
                    with_columns(new_samples, sample_group=group_expr),
                    f"from-{next_group_id}",
                )

    def upsert(self, batch: DataFrame) -> None:
        """Upsert a batch of calls. The operation is idempotent and independent of batch order."""
        self._assign_groups(batch)
        merge_key = ["sample_group", *VARIANT_KEY, "sample_id"]
        incoming = skew_join(
            batch.select(*GENOTYPES_SCHEMA), self._groups.read_or_empty(), ["sample_id"]
        )
        existing = self.table.read_partitions_of(incoming)
        candidates = union_by_name(
            existing, summary.get_latest_calls(incoming, merge_key)
        )
        n_partitions = target_partition_count(
            batch.sparkSession, existing.count() + batch.count()
        )
        # A single shuffle both co-locates calls for deduplication and partitions the data for writing.
        self.table.replace_partitions(
            summary.get_latest_calls(
                candidates.repartitionByRange(n_partitions, *merge_key), merge_key
            )
        )

    def backfill(self, genotypes: DataFrame, period: str = "quarter") -> None:
        """Upsert historical imports in batches, one per calendar ``period`` of ``imported_at``."""
        period_start = f"trunc(DATE(imported_at), {literal(period)})"
        for (start,) in sorted(genotypes.selectExpr(period_start).distinct().collect()):
            self.upsert(
                genotypes.where(
                    f"imported_at >= TIMESTAMP_NTZ '{start}' AND {period_start} = DATE '{start}'"
                )
            )


class IncrementalSummary:
    """A persisted variant summary that is updated incrementally and always matches a full rebuild.

    The ``summary`` table also stores the sums used to compute its means. The ``members`` table records each load's
    variant and sample pairs, which keeps ``total_samples`` exact across loads. A load looks up ``members`` only for
    previously loaded samples, which are tracked in the ``samples`` table.
    """

    _SUMS = {
        name: "bigint"
        for name in summary.PARTIAL_AGGREGATES
        if name not in VARIANT_SUMMARY_SCHEMA
    }

    def __init__(self, spark: SparkSession, root: str, min_lad: int = summary.MIN_LAD):
        self._min_lad = min_lad
        member_schema = {
            **VARIANT_SCHEMA,
            **columns("string", "sample_id", "load_id"),
            "is_first": "boolean",
        }
        self._members = Table(
            spark,
            f"{root}/members",
            member_schema | columns("bigint", *summary.PARTIAL_AGGREGATES),
        )
        self._samples = Table(
            spark, f"{root}/samples", columns("string", "sample_id", "load_id")
        )
        schema = (
            VARIANT_SUMMARY_SCHEMA
            | self._SUMS
            | columns("int", "first_load", "last_load")
            | {"region": "bigint"}
        )
        self.table = Table(
            spark, f"{root}/summary", schema, ["chr", "region"], VARIANT_KEY[1:]
        )

    def apply(self, genotypes: DataFrame, load_id: str) -> None:
        """Merge a load of calls into the summary. Idempotent per ``load_id``; retrying resumes an interrupted load."""
        applied_loads = self.table.loads()
        if load_id in applied_loads:
            return
        members = self._members.append(
            self._new_members(genotypes, load_id).sortWithinPartitions("sample_id"),
            load_id,
        )
        increments = with_columns(
            (
                self._members.read().where(f"load_id = {literal(load_id)}")
                if members is None
                else members
            ),
            region=REGION_EXPR,
            total_samples="IF(is_first, 1L, 0L)",
            first_load=str(len(applied_loads)),
            last_load=str(len(applied_loads)),
        )
        totals = aggregate_by(
            union_by_name(self.table.read_partitions_of(increments), increments),
            VARIANT_KEY,
            total_samples="sum(total_samples)",
            **summary.MERGE_AGGREGATES,
            first_load="min(first_load)",
            last_load="max(last_load)",
        )
        updated = summary.finalize_summary(
            totals, *self._SUMS, "first_load", "last_load"
        )
        self.table.replace_partitions(
            with_columns(updated, region=REGION_EXPR), load_id
        )

    def _new_members(self, genotypes: DataFrame, load_id: str) -> DataFrame:
        """Record the load's samples and return its partial aggregates per variant and sample.

        ``is_first`` is true if no earlier load contains that variant and sample pair.
        """
        load_literal = literal(load_id)
        self._samples.append(
            with_columns(
                genotypes.select("sample_id").distinct(), load_id=load_literal
            ),
            load_id,
        )
        partial_aggs = with_columns(
            summary.aggregate_sample_calls(genotypes, self._min_lad),
            load_id=load_literal,
        )
        if not self._members.loads():
            return with_columns(partial_aggs, is_first="true")
        samples = self._samples.read()
        reloaded_samples = samples.where(f"load_id = {load_literal}").join(
            samples.where(f"load_id <> {load_literal}"), "sample_id", "semi"
        )
        join_key = [*VARIANT_KEY, "sample_id"]
        existing_members = semi_join(
            self._members.read().where("is_first"), reloaded_samples, "sample_id"
        )
        joined = skew_join(
            partial_aggs,
            existing_members.selectExpr(*join_key, "false AS is_first"),
            join_key,
            "left",
        )
        return with_columns(joined, is_first="is_first IS NULL")

    def read(self) -> DataFrame:
        return self.table.read_or_empty().select(*VARIANT_SUMMARY_SCHEMA)

    def with_last_change(self) -> DataFrame:
        """Return the summary with a ``change`` column for the latest load: inserted, updated or unchanged."""
        last_load_index = len(self.table.loads()) - 1
        change_expr = f"CASE {last_load_index} WHEN first_load THEN 'inserted' WHEN last_load THEN 'updated' ELSE 'unchanged' END"
        return self.table.read().selectExpr(
            *VARIANT_SUMMARY_SCHEMA, f"{change_expr} AS change"
        )
