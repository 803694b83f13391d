"""Trio analysis of a child and both parents: Mendelian violations and de novo alleles."""

from pyspark.sql import DataFrame

from varloom.frames import with_columns, aggregate_by
from varloom.functions.text import matches
from varloom.operators.call_sets import CallSet
from varloom.operators.joins import LookupTable, skew_join
from varloom.schemas import SITE_KEY

TRIO_KEY = ["sample_id", "mother", "father"]
TRIO_MEMBERS = ("child", "mother", "father")
MIN_TRIO_DEPTH = 20


def check_mendelian_consistency(call_set: CallSet, pedigree: DataFrame) -> DataFrame:
    """Return one row per trio and called site where all three members have a diploid genotype, with ``is_explained``.

    ``is_explained`` is true if the child could have inherited one allele from each parent. On chrX a male has only the
    maternal allele, which callers report as homozygous. A trio must consist of three distinct samples. The output
    includes each member's ``_gt`` and ``_ad`` columns and the trio's ``min_gq``.

    Each call is replicated to every trio its sample belongs to, so a group has three rows regardless of family size.
    """
    trios = pedigree.where(
        "sample_id <> mother AND sample_id <> father AND mother <> father"
    )
    roles = trios.selectExpr(
        f"struct({', '.join(TRIO_KEY)}, sex <=> 'male' AS is_male) AS trio",
        f"posexplode(array({', '.join(TRIO_KEY)}))",
    ).toDF("trio", "role", "sample_id")
    diploid_calls = call_set.calls.where(matches("gt", "[0-9]{1,9}[/|][0-9]{1,9}"))
    calls = LookupTable(roles, ["sample_id"]).attach(diploid_calls, "trio", "role")
    member_aggs = {
        member: f"max(struct(gt, ad)) FILTER (WHERE role = {role})"
        for role, member in enumerate(TRIO_MEMBERS)
    }
    complete_trios = aggregate_by(
        calls, [*SITE_KEY, "trio"], min_gq="min(gq)", **member_aggs
    ).dropna(subset=TRIO_MEMBERS)
    trio_sites = skew_join(
        complete_trios,
        call_set.sites.select(*SITE_KEY, "ref", "alts", "filter"),
        SITE_KEY,
    ).selectExpr(
        "cohort",
        "trio.*",
        "chr",
        "pos",
        "ref",
        "alts",
        "filter",
        *(
            f"{member}.{field} AS {member}_{field}"
            for field in ("gt", "ad")
            for member in TRIO_MEMBERS
        ),
        *(
            f"CAST(split({member}.gt, '[/|]') AS ARRAY<INT>) AS {member}_alleles"
            for member in TRIO_MEMBERS
        ),
        "min_gq",
    )

    def parent_has_allele(parent: str, index: int) -> str:
        return f"array_contains({parent}_alleles, child_alleles[{index}])"

    is_consistent = f"""IF(chr = 'chrX' AND is_male,
        child_alleles[0] = child_alleles[1] AND {parent_has_allele("mother", 0)},
        {parent_has_allele("mother", 0)} AND {parent_has_allele("father", 1)} OR {parent_has_allele("mother", 1)} AND {parent_has_allele("father", 0)})"""
    return with_columns(trio_sites, is_explained=is_consistent).drop("is_male")


def compute_violation_rates(trio_sites: DataFrame) -> DataFrame:
    """Count checked sites and Mendelian violations per cohort and trio. A high rate suggests a misassigned parent."""
    counts = aggregate_by(
        trio_sites,
        ["cohort", *TRIO_KEY],
        n_sites="count(*)",
        n_violations="count_if(NOT is_explained)",
    )
    return with_columns(counts, violation_rate="n_violations / n_sites")


def find_de_novo_alleles(
    trio_sites: DataFrame, min_depth: int = MIN_TRIO_DEPTH
) -> DataFrame:
    """Return one row per ``alt`` carried by the child but neither parent, at passing sites with a Mendelian violation.

    All three members need at least ``min_depth`` reads for REF and that ALT combined, since a parent's allele could be
    missed at lower depth.
    """
    child_only_alleles = (
        "array_except(child_alleles, concat(mother_alleles, father_alleles, array(0)))"
    )
    alleles = trio_sites.where("NOT is_explained AND filter = 'PASS'").selectExpr(
        "*", f"explode({child_only_alleles}) AS allele"
    )
    has_min_depth = " AND ".join(
        f"BIGINT(get({member}_ad, 0)) + get({member}_ad, allele) >= {min_depth}"
        for member in TRIO_MEMBERS
    )
    candidates = with_columns(
        alleles.where(has_min_depth),
        alt="get(alts, allele - 1)",
        zygosity="IF(child_alleles[0] = child_alleles[1], 'hom', 'het')",
    )
    return candidates.where("alt <> '*'").select(
        "cohort", "sample_id", "chr", "pos", "ref", "alt", "zygosity"
    )
