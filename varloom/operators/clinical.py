"""Clinical annotation and carrier analysis of rare variants."""

from pyspark.sql import DataFrame

from varloom.frames import with_columns, aggregate_by
from varloom.functions.alleles import VARIANT_ID
from varloom.operators.joins import skew_join
from varloom.operators.summary import MIN_LAD, filter_carrier_calls
from varloom.schemas import (
    CARRIER_VARIANTS_SCHEMA,
    CLINICAL_VARIANTS_SCHEMA,
    VARIANT_KEY,
)


def _with_distinct_lists(
    df: DataFrame, lookup: DataFrame, keys: list[str], **source_columns: str
) -> DataFrame:
    """Add sorted arrays of the distinct ``lookup`` values for each key. Aggregating before the join avoids fan-out."""
    value_lists = aggregate_by(
        lookup,
        keys,
        **{
            name: f"sort_array(collect_set({source}))"
            for name, source in source_columns.items()
        },
    )
    return with_columns(
        skew_join(df, value_lists, keys, "left"),
        **{name: f"coalesce({name}, array())" for name in source_columns},
    )


def clinical_annotation(
    annotated: DataFrame, known_variants: DataFrame, gene_links: DataFrame
) -> DataFrame:
    """Add each variant's clinical assertions and conditions, and each gene's phenotypes and modes of inheritance."""
    assertions = known_variants.where("resource = 'clinvar'")
    with_assertions = _with_distinct_lists(
        annotated,
        assertions,
        VARIANT_KEY,
        clinvar_assertions="significance",
        clinvar_conditions="condition_name",
    )
    with_phenotypes = _with_distinct_lists(
        with_assertions,
        gene_links,
        ["gene_symbol"],
        gene_phenotypes="phenotype",
        gene_inheritance="inheritance",
    )
    return with_phenotypes.selectExpr(*CLINICAL_VARIANTS_SCHEMA)


def _join_carriers(
    variants: DataFrame, genotypes: DataFrame, min_lad: int
) -> DataFrame:
    """Return one row per distinct ``variants`` row and carrier, with ``is_hom`` set if any call is homozygous."""
    calls = skew_join(filter_carrier_calls(genotypes, min_lad), variants, VARIANT_KEY)
    return aggregate_by(
        calls, [*variants.columns, "sample_id"], is_hom="bool_or(is_hom)"
    )


def build_carrier_variants(
    clinical: DataFrame,
    genotypes: DataFrame,
    samples: DataFrame,
    min_lad: int = MIN_LAD,
) -> DataFrame:
    """Join each clinical row to the carriers of its variant, adding zygosity, patient and call date."""
    carriers = _join_carriers(
        clinical.select(*VARIANT_KEY).distinct(), genotypes, min_lad
    )
    with_patients = carriers.join(
        samples.select("sample_id", "patient_id", "call_date"), "sample_id", "left"
    )
    carrier_variants = skew_join(
        with_columns(with_patients, zygosity="IF(is_hom, 'hom', 'het')"),
        clinical,
        VARIANT_KEY,
    )
    return carrier_variants.selectExpr(*CARRIER_VARIANTS_SCHEMA)


def find_damaging_carriers(
    annotated: DataFrame, genotypes: DataFrame, min_lad: int = MIN_LAD
) -> DataFrame:
    """Return one row per gene, variant and carrier for rare variants with high or moderate impact on that gene."""
    damaging = aggregate_by(
        annotated.where(
            "consequence_impact IN ('high_impact', 'moderate_impact') AND gene_symbol IS NOT NULL"
        ),
        [*VARIANT_KEY, "gene_symbol"],
        is_high_impact="bool_or(consequence_impact = 'high_impact')",
    )
    return with_columns(
        _join_carriers(damaging, genotypes, min_lad), variant_id=VARIANT_ID
    )


def compute_gene_burden(carriers: DataFrame, samples: DataFrame) -> DataFrame:
    """Count the distinct variants, carriers and patients per gene in the output of ``find_damaging_carriers``."""
    return aggregate_by(
        carriers.join(samples.select("sample_id", "patient_id"), "sample_id", "left"),
        ["gene_symbol"],
        n_variants="count(DISTINCT variant_id)",
        n_high_impact="count(DISTINCT variant_id) FILTER (WHERE is_high_impact)",
        n_carriers="count(DISTINCT sample_id)",
        n_hom_carriers="count(DISTINCT sample_id) FILTER (WHERE is_hom)",
        n_patients="count(DISTINCT patient_id)",
    )


def recessive_candidates(carriers: DataFrame, gene_links: DataFrame) -> DataFrame:
    """Find samples from ``find_damaging_carriers`` that may have both copies of a gene affected. Phase is ignored."""
    candidates = aggregate_by(
        carriers,
        ["sample_id", "gene_symbol"],
        n_hom="count_if(is_hom)",
        n_het="count_if(NOT is_hom)",
        variant_ids="sort_array(collect_set(variant_id))",
    ).where("n_hom >= 1 OR n_het >= 2")
    recessive_genes = aggregate_by(
        gene_links, ["gene_symbol"], known_recessive="bool_or(inheritance = 'AR')"
    )
    return skew_join(candidates, recessive_genes, ["gene_symbol"], "left").selectExpr(
        "sample_id",
        "gene_symbol",
        "IF(n_hom >= 1, 'homozygous', 'possible_compound_het') AS model",
        "n_hom",
        "n_het",
        "variant_ids",
        "known_recessive IS TRUE AS known_recessive",
    )
