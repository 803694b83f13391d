"""Rare variant filtering and annotation."""

from pyspark.sql import DataFrame

from varloom.frames import with_columns, union_by_name, aggregate_by
from varloom.functions.impact import impact_class, impact_rank
from varloom.functions.text import literal
from varloom.operators.joins import skew_join
from varloom.schemas import (
    ANNOTATED_VARIANTS_SCHEMA,
    POPULATION_FREQS_SCHEMA,
    RARE_VARIANTS_SCHEMA,
    VARIANT_KEY,
)

MAX_AF = 0.01

# Maps source annotation columns to their names in the annotated variants table.
_COLUMN_RENAMES = {
    "chrom": "chr",
    "symbol": "gene_symbol",
    "gene": "gene_id",
    "feature": "transcript_id",
    "clin_sig": "clinvar_significance",
}
_PICKED_COLUMNS = ["transcript_id", "gene_symbol", "consequence", "consequence_impact"]


def is_rare_frequency(af_joint: str, max_af: float = MAX_AF) -> str:
    return f"({af_joint} IS NULL OR {af_joint} < {max_af}D)"


def find_rare_variants(
    summary: DataFrame, population_freqs: DataFrame, max_af: float = MAX_AF
) -> DataFrame:
    """Return summary rows whose catalogue frequency is missing or below ``max_af``, once per qualifying entry.

    A variant is novel only if it has no catalogue entry. Variants listed only as common are dropped.
    """
    catalogue = population_freqs.selectExpr(
        *VARIANT_KEY,
        *(
            f"{name} AS gnomad_{name}"
            for name in POPULATION_FREQS_SCHEMA
            if name not in VARIANT_KEY
        ),
        "true AS is_listed",
    )
    rare_variants = summary.join(catalogue, VARIANT_KEY, "left").where(
        is_rare_frequency("gnomad_af_joint", max_af)
    )
    flagged = with_columns(
        rare_variants,
        is_novel="is_listed IS NULL",
        gnomad_af_joint="coalesce(gnomad_af_joint, 0)",
    )
    return flagged.selectExpr(*RARE_VARIANTS_SCHEMA)


def filter_rare(
    variants: DataFrame, population_freqs: DataFrame, max_af: float = MAX_AF
) -> DataFrame:
    """Apply the ``find_rare_variants`` filter without duplicating rows, adding only ``is_novel``."""
    catalogue = aggregate_by(
        population_freqs,
        VARIANT_KEY,
        is_rare=f"bool_or({is_rare_frequency('af_joint', max_af)})",
    )
    rare_variants = skew_join(variants, catalogue, VARIANT_KEY, "left").where(
        "is_rare IS NOT FALSE"
    )
    return with_columns(rare_variants, is_novel="is_rare IS NULL").drop("is_rare")


def classify_annotation_impact(annotations: DataFrame) -> DataFrame:
    """Rename annotation columns to match the annotated variants table and add ``consequence_impact``."""
    return with_columns(
        annotations.withColumnsRenamed(_COLUMN_RENAMES),
        consequence_impact=impact_class("consequence"),
    )


def attach_annotations(variants: DataFrame, annotations: DataFrame) -> DataFrame:
    """Return one row per variant and transcript, classified by impact. Unannotated variants default to ``modifier``."""
    joined = variants.join(classify_annotation_impact(annotations), VARIANT_KEY, "left")
    return with_columns(
        joined, consequence_impact="coalesce(consequence_impact, 'modifier')"
    )


def annotate_rare_variants(
    rare_variants: DataFrame, annotations: DataFrame
) -> DataFrame:
    """Build the annotated variants table by applying ``attach_annotations`` to the output of ``find_rare_variants``."""
    return attach_annotations(rare_variants, annotations).selectExpr(
        *ANNOTATED_VARIANTS_SCHEMA
    )


def find_rare_high_impact_variants(
    annotations: DataFrame, population_freqs: DataFrame, max_af: float = MAX_AF
) -> DataFrame:
    """Return annotated rare high-impact variants with ``genes`` and ``is_novel``, including those with no carriers."""
    high_impact = classify_annotation_impact(annotations).where(
        "consequence_impact = 'high_impact'"
    )
    variants = aggregate_by(
        high_impact, VARIANT_KEY, genes="sort_array(collect_set(gene_symbol))"
    )
    return filter_rare(variants, population_freqs, max_af)


def find_sites_at_rare_positions(
    sites: DataFrame, rare_variants: DataFrame
) -> DataFrame:
    """Return the sites that share a position with a rare variant, deduplicated by keeping the smallest ``id``."""
    distinct_sites = aggregate_by(sites, VARIANT_KEY, id="min(id)")
    return skew_join(
        distinct_sites,
        rare_variants.select("chr", "pos").distinct(),
        ["chr", "pos"],
        "left_semi",
    )


def find_unannotated_sites(
    rare_variants: DataFrame, annotations: DataFrame
) -> DataFrame:
    """Return the distinct rare variants that have no annotation yet."""
    annotated_keys = (
        annotations.withColumnsRenamed(_COLUMN_RENAMES).select(*VARIANT_KEY).distinct()
    )
    return (
        rare_variants.select(*VARIANT_KEY, "allele_count", "is_novel")
        .distinct()
        .join(annotated_keys, VARIANT_KEY, "left_anti")
    )


def _pick_best_per_variant(
    annotated: DataFrame,
    priority_exprs: list[str],
    columns: list[str],
    **aggregates: str,
) -> DataFrame:
    """Select ``columns`` from each variant's top-ranked row. Uses ``min_by`` to pre-aggregate before the shuffle."""
    tie_breakers = [
        f"{name} IS NULL, {name}"
        for name in ("transcript_id", "consequence", "gene_symbol")
    ]
    sort_key = ", ".join(
        [*priority_exprs, impact_rank("consequence_impact"), *tie_breakers]
    )
    best_row_expr = f"min_by(struct({', '.join(columns)}), struct({sort_key}))"
    return aggregate_by(
        annotated, ["variant_id"], best=best_row_expr, **aggregates
    ).selectExpr("variant_id", "best.*", *aggregates)


def pick_highest_impact(annotated: DataFrame) -> DataFrame:
    """Return each variant's highest-impact transcript and its distinct transcript count."""
    return _pick_best_per_variant(
        annotated, [], _PICKED_COLUMNS, n_transcripts="count(DISTINCT transcript_id)"
    )


def pick_canonical_transcript(
    annotated: DataFrame, transcripts: DataFrame
) -> DataFrame:
    """Select one transcript per variant, preferring canonical transcripts and breaking ties by highest impact."""
    flagged = annotated.join(
        transcripts.select("transcript_id", "canonical"), "transcript_id", "left"
    )
    return _pick_best_per_variant(
        with_columns(flagged, is_canonical="canonical IS TRUE"),
        ["NOT is_canonical"],
        [*_PICKED_COLUMNS, "is_canonical"],
    )


def rare_variant_yield(summary: DataFrame, annotated: DataFrame) -> DataFrame:
    """Return one row with distinct counts of all, rare, novel and high-impact variants."""
    rare_variants = annotated.selectExpr(
        "variant_id",
        "true AS is_rare",
        "is_novel",
        "consequence_impact = 'high_impact' AS is_high_impact",
    )
    flags = {
        name: f"bool_or({name})" for name in ("is_rare", "is_novel", "is_high_impact")
    }
    return aggregate_by(
        aggregate_by(
            union_by_name(summary.select("variant_id"), rare_variants),
            ["variant_id"],
            **flags,
        ),
        [],
        n_variants="count(*)",
        n_rare="count_if(is_rare)",
        n_novel="count_if(is_novel)",
        n_high_impact="count_if(is_high_impact)",
        rare_share="try_divide(count_if(is_rare), count(*))",
        high_impact_share="try_divide(count_if(is_high_impact), count(*))",
    )


def row_counts(**tables: DataFrame) -> DataFrame:
    """Return one row per table with its ``table_name`` and ``row_count``."""
    return union_by_name(
        *(
            df.selectExpr(f"{literal(name)} AS table_name", "count(*) AS row_count")
            for name, df in tables.items()
        )
    )
