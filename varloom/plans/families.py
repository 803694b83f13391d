"""Mendelian consistency checks and rare de novo variant detection in trios."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from varloom.frames import (
    with_columns,
    materialize,
    materialized,
    union_by_name,
    run_concurrently,
)
from varloom.functions.impact import impact_class
from varloom.operators import families
from varloom.operators.annotation import select_distinct_sites
from varloom.operators.call_sets import CallSet
from varloom.operators.consequences import (
    predict_flanking_and_intergenic,
    predict_consequences,
)
from varloom.operators.genome import Genome
from varloom.operators.joins import skew_join
from varloom.operators.left_alignment import normalize_alleles
from varloom.operators.rare import MAX_AF, filter_rare
from varloom.operators.transcripts import (
    VARIANT_TRANSCRIPT_KEY,
    with_coding_change,
    locate_in_transcripts,
)
from varloom.plans.joint_genotyping import build_joint_call_set
from varloom.schemas import VARIANT_KEY
from varloom.sinks.tables import publish

_VIOLATION_COLUMNS = [
    *("cohort", *families.TRIO_KEY, "chr", "pos", "ref", "alts", "filter"),
    *(f"{member}_gt" for member in families.TRIO_MEMBERS),
    "min_gq",
]
_CANDIDATE_COLUMNS = [
    "cohort",
    "sample_id",
    "chr",
    "old_pos AS site_pos",
    "pos",
    "ref",
    "alt",
    "zygosity",
    "is_novel",
]


class FamilyCheckResult(NamedTuple):
    violations: DataFrame
    report: DataFrame


def check_families(
    call_set: CallSet, pedigree: DataFrame, output: str
) -> FamilyCheckResult:
    """Publish the Mendelian ``violations`` and a ``report`` of the violation rate for each evaluated trio."""
    with materialized(
        families.check_mendelian_consistency(call_set, pedigree).select(
            *_VIOLATION_COLUMNS, "is_explained"
        )
    ) as trio_calls:
        published = run_concurrently(
            pedigree.sparkSession,
            lambda: publish(
                trio_calls.where("NOT is_explained").select(*_VIOLATION_COLUMNS),
                f"{output}/violations",
            ),
            lambda: publish(
                families.compute_violation_rates(trio_calls), f"{output}/report"
            ),
        )
    return FamilyCheckResult(*published)


def de_novo_rare_variants(
    records: DataFrame,
    pedigree: DataFrame,
    genome: Genome,
    population_freqs: DataFrame,
    transcripts: DataFrame,
    output: str,
    max_af: float = MAX_AF,
) -> DataFrame:
    """Joint-genotype families and publish each child's rare de novo variants, with consequences per nearby transcript.

    ``site_pos`` is the position as originally called; ``pos``, ``ref`` and ``alt`` describe the normalized allele.
    """
    alleles = materialize(
        families.find_de_novo_alleles(
            families.check_mendelian_consistency(
                build_joint_call_set(records), pedigree
            )
        )
    )
    rare_alleles = filter_rare(
        normalize_alleles(alleles, genome), population_freqs, max_af
    )
    with materialized(rare_alleles.selectExpr(*_CANDIDATE_COLUMNS)) as candidates:
        sites = select_distinct_sites(candidates)
        transcript_consequences = predict_consequences(
            with_coding_change(locate_in_transcripts(sites, transcripts))
        )
        consequence_dfs = (
            df.selectExpr(
                *VARIANT_TRANSCRIPT_KEY, "symbol AS gene_symbol", "consequence"
            )
            for df in (
                transcript_consequences,
                predict_flanking_and_intergenic(sites, transcripts),
            )
        )
        consequences = with_columns(
            union_by_name(*consequence_dfs),
            consequence_impact=impact_class("consequence"),
        )
        return publish(skew_join(candidates, consequences, VARIANT_KEY), output)
