"""Joint genotyping: build a filtered multi-sample VCF from each cohort's gVCFs."""

import logging
from collections.abc import Sequence
from itertools import batched

from pyspark.sql import DataFrame

from varloom.errors import MissingInputError
from varloom.frames import (
    with_columns,
    materialize,
    materialize_with_metrics,
    materialized,
    aggregate_by,
    run_concurrently,
)
from varloom.functions.contigs import CALLED_CONTIGS, contig_rank
from varloom.functions.text import (
    format_comma_list,
    encode_file_name,
    literal,
    sql_literals,
)
from varloom.operators import call_sets, site_filters
from varloom.operators.combine import combine_gvcfs
from varloom.operators.genotyping import MIN_SITE_QUAL, call_genotypes, call_sites
from varloom.operators.joins import LookupTable
from varloom.operators.known_sites import annotate_known_ids, label_training_sites
from varloom.operators.recalibration import MixtureSettings, score_sites
from varloom.operators.site_features import (
    FEATURE_KEYS,
    aggregate_site_features,
    with_features,
)
from varloom.operators.variants import restrict_contigs
from varloom.plans.checks import require_rows
from varloom.schemas import GVCF_RECORDS_SCHEMA, SITE_CALLS_SCHEMA, SITE_KEY, columns
from varloom.sinks.tables import CommitLog, Table, publish
from varloom.sinks.vcf import build_header_lines, info_field_expr, publish_vcfs
from varloom.sources.tsv import read_manifest

log = logging.getLogger(__name__)

# Smaller cohorts have too few sites to train a model, so they fall back to hard filtering.
MIN_RECALIBRATION_SAMPLES = 30

_FEATURE_DECIMALS = 6


def publish_combined(records: DataFrame, output: str) -> DataFrame:
    """Publish the combined gVCF records, partitioned by cohort and contig."""
    return publish(combine_gvcfs(records), output, ["cohort", "chr"])


def recalibrate(
    sites: DataFrame,
    group_cols: list[str],
    output: str,
    settings: MixtureSettings = MixtureSettings(),
) -> tuple[DataFrame, DataFrame]:
    """Score materialized, labelled sites per group, then publish and return the ``scores`` and ``tranches`` tables."""
    scores = publish(
        score_sites(sites, group_cols, settings), f"{output}/scores", group_cols
    )
    return scores, publish(
        site_filters.compute_sensitivity_tranches(scores, "vqslod", group_cols),
        f"{output}/tranches",
    )


def _apply_recalibration(
    labelled: DataFrame, cohorts: LookupTable, output: str, settings: MixtureSettings
) -> DataFrame:
    """Replace hard-filter labels with tranche labels for each cohort and mode that has enough training data."""
    group_cols = ["cohort", "mode"]
    group_stats = cohorts.attach(
        aggregate_by(labelled, group_cols, has_truth="bool_or(truth)"),
        "size(samples) AS n_samples",
    )
    eligibility = LookupTable(
        with_columns(
            group_stats,
            is_learnable=f"has_truth AND n_samples >= {MIN_RECALIBRATION_SAMPLES}",
        ),
        group_cols,
    )
    model_input = with_columns(
        eligibility.attach(labelled, "is_learnable"),
        training="training AND is_learnable",
    )
    scores, tranches = recalibrate(
        model_input.drop("is_learnable"), group_cols, output, settings
    )
    unlabelled = with_columns(scores, filter="IF(vqslod IS NULL, filter, NULL)")
    return site_filters.apply_tranches(unlabelled, tranches, "vqslod", group_cols)


def _build_meta_lines(info_keys: Sequence[str], use_vqsr: bool) -> list[str]:
    filters = {site_filters.HARD_FILTER: "Misses a fixed quality threshold"}
    if use_vqsr:
        tranche_names = list(site_filters.build_tranche_names().values())
        for mode in ("SNP", "INDEL"):
            for name in [*tranche_names, f"{tranche_names[-1]}+"]:
                filters[f"VQSRTranche{mode}{name}"] = (
                    f"{mode} score in the truth sensitivity tranche {name}"
                )
    return [
        *(
            f'##FILTER=<ID={name},Description="{description}">'
            for name, description in filters.items()
        ),
        *build_header_lines("INFO", info_keys),
        *build_header_lines("FORMAT", call_sets.CALL_FORMAT),
        *(f"##contig=<ID={contig}>" for contig in CALLED_CONTIGS),
    ]


def _publish_call_sets(
    sites: DataFrame,
    calls: DataFrame,
    cohorts: LookupTable,
    output: str,
    use_vqsr: bool,
) -> None:
    calls_at_sites = LookupTable(sites.select(*SITE_KEY), SITE_KEY).narrow(calls)
    info_exprs = {"AC": format_comma_list("ac"), "AN": "an", "DP": "dp"}
    info_exprs |= {
        key: f"round({name}, {_FEATURE_DECIMALS})" for name, key in FEATURE_KEYS.items()
    }
    if use_vqsr:
        info_exprs["VQSLOD"] = "vqslod"
    file_expr = encode_file_name(
        "concat(cohort, '.vqsr')" if use_vqsr else "concat(cohort, '.hard_filtered')"
    )
    publish_vcfs(
        with_columns(
            call_sets.pivot_calls(calls_at_sites, cohorts).join(sites, SITE_KEY),
            file=file_expr,
        ),
        with_columns(
            cohorts.table,
            file=file_expr,
            meta_lines=f"array({sql_literals(_build_meta_lines(list(info_exprs), use_vqsr))})",
        ),
        output,
        alt=format_comma_list("alts"),
        info=info_field_expr(**info_exprs),
        format=literal(":".join(call_sets.CALL_FORMAT)),
    )


def _call_and_hard_filter_sites(
    calls: DataFrame, records: DataFrame, min_qual: float
) -> DataFrame:
    sites = with_columns(
        call_sites(calls, min_qual), id="STRING(NULL)", filter="STRING(NULL)"
    )
    return site_filters.apply_hard_filter(
        with_features(sites, aggregate_site_features(records)), _FEATURE_DECIMALS
    )


def _genotype_records(records: DataFrame) -> DataFrame:
    return call_genotypes(combine_gvcfs(records)).drop("pl", "record_pos")


def build_joint_call_set(
    records: DataFrame, min_qual: float = MIN_SITE_QUAL
) -> call_sets.CallSet:
    """Return each cohort's hard-filtered sites and genotypes as DataFrames, without writing a VCF."""
    calls = materialize(_genotype_records(records))
    return call_sets.CallSet(
        _call_and_hard_filter_sites(calls, records, min_qual), calls
    )


def run_joint_genotyping(
    records: DataFrame,
    known_variants: DataFrame,
    output: str,
    cohort: str | None = None,
    use_vqsr: bool = True,
    min_qual: float = MIN_SITE_QUAL,
    settings: MixtureSettings = MixtureSettings(),
    manifest: str | None = None,
) -> DataFrame:
    """Genotype one ``cohort``, or all cohorts independently in a single run, and return the labelled sites.

    Publishes ``{cohort}.vqsr`` under ``vcf``, plus the ``scores`` and ``tranches`` tables. If ``use_vqsr`` is false,
    publishes only ``{cohort}.hard_filtered`` under ``vcf``. If a ``manifest`` path is given, only the listed samples
    are included, and cohorts with no listed samples are skipped. ``n_samples`` is the number of sample columns in a
    site's VCF.
    """
    spark = records.sparkSession
    if cohort is not None:
        records = records.where(f"cohort = {literal(cohort)}")
    require_rows(
        records,
        "gVCF records" if cohort is None else f"gVCF records in cohort {cohort}",
    )
    if manifest is not None:
        records = LookupTable(
            read_manifest(spark, manifest).select("sample_id").distinct(), ["sample_id"]
        ).attach(records)

    with materialized(_genotype_records(records)) as calls:
        labelled = annotate_known_ids(
            _call_and_hard_filter_sites(calls, records, min_qual), known_variants
        )
        labelled = (
            label_training_sites(labelled, known_variants) if use_vqsr else labelled
        )
        sites, cohorts = run_concurrently(
            spark,
            lambda: materialize(labelled),
            lambda: call_sets.collect_cohort_samples(records),
        )
        sites = (
            _apply_recalibration(sites, cohorts, output, settings)
            if use_vqsr
            else sites
        )
        _publish_call_sets(sites, calls, cohorts, f"{output}/vcf", use_vqsr)
    return cohorts.attach(sites, "BIGINT(size(samples)) AS n_samples")


class ShardedGenotyping:
    """Resumable site calling, sharded by cohort and contig. A restarted run skips completed shards.

    The shard key includes a ``digest`` of its records and ``min_qual``, so a shard is recomputed when either changes.
    """

    SHARD = columns("string", "cohort", "chr", "digest")

    def __init__(
        self, records: DataFrame, output: str, min_qual: float = MIN_SITE_QUAL
    ):
        self._records = records
        self._min_qual = min_qual
        self.sites = Table(
            records.sparkSession,
            f"{output}/sites",
            SITE_CALLS_SCHEMA | self.SHARD,
            ["cohort", "chr"],
            ["pos"],
        )
        self._ledger = CommitLog(self.sites, f"{output}/shards", self.SHARD)
        checksum_expr = f"sum(CAST(xxhash64(to_json(struct({', '.join(GVCF_RECORDS_SCHEMA)}))) AS DECIMAL(28)))"
        digest_expr = f"concat({checksum_expr}, '/{float(min_qual)}')"
        self._shards = materialize(
            aggregate_by(
                restrict_contigs(records), ["cohort", "chr"], digest=digest_expr
            )
        )

    def run(
        self, contigs: Sequence[str] = CALLED_CONTIGS, contigs_per_job: int = 12
    ) -> int:
        """Call sites for the pending shards on ``contigs`` and return the number of shards processed.

        Shards are committed in batches of ``contigs_per_job`` contigs, so an interrupted run loses at most one batch.
        """
        pending, metrics = materialize_with_metrics(
            self._ledger.missing(restrict_contigs(self._shards, contigs)),
            n="count(*)",
            contigs="collect_set(chr)",
        )
        log.info("%d shard(s) to genotype", metrics["n"])
        for contig_batch in batched(
            (contig for contig in contigs if contig in metrics["contigs"]),
            contigs_per_job,
        ):
            shards = LookupTable(
                restrict_contigs(pending, contig_batch), ["cohort", "chr"]
            )
            records = shards.attach(restrict_contigs(self._records, contig_batch))
            sites = call_sites(call_genotypes(combine_gvcfs(records)), self._min_qual)
            self._ledger.append(shards.attach(sites, "digest"), shards.table)
        return metrics["n"]

    def gather(self) -> DataFrame:
        """Return the sites of all shards with ``contig_rank``. Raises ``MissingInputError`` if a shard is incomplete."""
        incomplete = self._ledger.missing(self._shards).first()
        if incomplete:
            raise MissingInputError(
                f"shard {incomplete['chr']} of cohort {incomplete['cohort']} is not complete"
            )
        current_sites = self.sites.read_or_empty().join(
            self._shards, list(self.SHARD), "left_semi"
        )
        return with_columns(
            current_sites.select(*SITE_CALLS_SCHEMA), contig_rank=contig_rank("chr")
        )

    def shard_report(self) -> DataFrame:
        """Return the site count, allele totals and position range of each non-empty shard."""
        return aggregate_by(
            self.gather(),
            ["cohort", "chr", "contig_rank"],
            n_sites="count(*)",
            n_alts="sum(size(alts))",
            first_pos="min(pos)",
            last_pos="max(pos)",
            total_ac="sum(aggregate(ac, 0L, (total, copies) -> total + copies))",
            total_an="sum(an)",
        )
