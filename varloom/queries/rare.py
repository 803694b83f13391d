"""Queries for selecting, annotating and exporting rare variants and finding their carriers."""

from pyspark.sql import DataFrame, SparkSession

from varloom.frames import materialize, run_concurrently
from varloom.operators import clinical, rare
from varloom.operators.annotation import at_positions
from varloom.operators.normalization import normalized_sites
from varloom.operators.summary import variant_summary
from varloom.plans import rare_variants as jobs
from varloom.plans.end_to_end import GvcfsToWarehouse
from varloom.queries.laboratory import QueryContext

_FINDING_COLUMNS = [
    "variant_id",
    "transcript_id",
    "sample_id",
    "zygosity",
    "patient_id",
    "call_date",
    "gene_symbol",
    "consequence",
    "consequence_impact",
    "total_samples",
    "allele_count",
    "cohort_af",
    "gnomad_af_joint",
    "is_novel",
    "clinvar_assertions",
    "gene_phenotypes",
]


def _tables(ctx: QueryContext) -> jobs.RareVariantTables:
    return jobs.RareVariantTables(ctx.spark, ctx.output("tables"))


def _build_annotated_table(ctx: QueryContext) -> DataFrame:
    """Compute the annotated rare variant table without publishing it or its upstream tables."""
    summary = materialize(variant_summary(ctx["genotypes"]))
    return rare.annotate_rare_variants(
        rare.find_rare_variants(summary, ctx["population_freqs"]), ctx["annotations"]
    )


def _annotate_rare_variants(ctx: QueryContext, variants: DataFrame) -> DataFrame:
    return rare.attach_annotations(ctx.rare_among(variants), ctx["annotations"])


def _find_damaging_carriers(ctx: QueryContext) -> DataFrame:
    return clinical.find_damaging_carriers(
        ctx.rare_among(rare.classify_annotation_impact(ctx["annotations"])),
        ctx["genotypes"],
    )


def _get_pipeline_findings(ctx: QueryContext, use_vqsr: bool) -> DataFrame:
    pipeline = GvcfsToWarehouse(ctx, ctx.output("chain"), use_vqsr)
    pipeline.run()
    return pipeline.exported().select(*_FINDING_COLUMNS)


def rare_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summarized variants that are absent from the population catalogue or listed below 1% frequency."""
    ctx = QueryContext(spark, data_dir)
    tables = _tables(ctx)
    tables.build_summary(ctx["genotypes"])
    return tables.build_rare(ctx["population_freqs"])


def annotated_rare_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate the cohort's rare variants with the affected transcripts and predicted impact."""
    ctx = QueryContext(spark, data_dir)
    tables = _tables(ctx)
    tables.build_summary(ctx["genotypes"])
    tables.build_rare(ctx["population_freqs"])
    return tables.build_annotated(ctx["annotations"])


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the summary, rare and annotated tables and return their row counts as a sanity check."""
    ctx = QueryContext(spark, data_dir)
    tables = _tables(ctx)
    tables.refresh(ctx)
    return tables.row_counts()


def clinical_annotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add clinical assertions and gene phenotypes to the annotated rare variants."""
    ctx = QueryContext(spark, data_dir)
    return _tables(ctx).build_clinical(
        ctx["known_variants"],
        ctx.gene_links(),
        materialize(_build_annotated_table(ctx)),
    )


def clinical_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the clinical table to the positions in the ``lookup`` region set."""
    lookup_positions = (
        QueryContext(spark, data_dir)
        .regions("lookup")
        .selectExpr("chr", "start_pos AS pos")
    )
    return at_positions(clinical_annotation(spark, data_dir), lookup_positions)


def warehouse_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the per-carrier rare variant table twice and return it after the second load overwrites the first."""
    ctx = QueryContext(spark, data_dir)
    annotated = _build_annotated_table(ctx)
    variants = materialize(
        clinical.clinical_annotation(annotated, ctx["known_variants"], ctx.gene_links())
    )
    tables = _tables(ctx)
    tables.build_export(ctx["genotypes"], ctx["samples"], variants)
    return tables.build_export(ctx["genotypes"], ctx["samples"], variants)


def rare_sites_vcf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the normalized cohort sites at rare variant positions, the only sites that need annotation."""
    ctx = QueryContext(spark, data_dir)
    sites, variants = run_concurrently(
        spark,
        lambda: normalized_sites(ctx.joint_vcfs(), ctx.genome()),
        ctx.counted_variants,
    )
    return jobs.rare_sites_vcf(
        sites, ctx.rare_among(variants), ctx.output("rare_sites")
    )


def unannotated_rare_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the rare variants that are missing from the annotation table."""
    ctx = QueryContext(spark, data_dir)
    rare_df = ctx.rare_among(ctx.counted_variants())
    return jobs.publish_unannotated_sites_vcf(
        rare_df, ctx["annotations"], ctx.output("unannotated")
    )


def pick_highest_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the highest-impact transcript annotation for each rare variant."""
    ctx = QueryContext(spark, data_dir)
    return rare.pick_highest_impact(
        _annotate_rare_variants(ctx, ctx.counted_variants())
    )


def pick_canonical_transcript(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select one annotation per rare variant, preferring a canonical transcript."""
    ctx = QueryContext(spark, data_dir)
    return rare.pick_canonical_transcript(
        _annotate_rare_variants(ctx, ctx.counted_variants()), ctx["transcripts"]
    )


def rare_variant_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cohort's rare, novel and high-impact variants."""
    ctx = QueryContext(spark, data_dir)
    variants = ctx.counted_variants()
    return rare.rare_variant_yield(variants, _annotate_rare_variants(ctx, variants))


def gene_rare_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count damaging rare variants and their carriers per gene."""
    ctx = QueryContext(spark, data_dir)
    return clinical.compute_gene_burden(_find_damaging_carriers(ctx), ctx["samples"])


def recessive_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find samples in which damaging rare variants may affect both copies of a gene."""
    ctx = QueryContext(spark, data_dir)
    return clinical.recessive_candidates(_find_damaging_carriers(ctx), ctx.gene_links())


def gvcfs_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the gVCF-to-warehouse pipeline with hard filters and return the findings per carrier."""
    return _get_pipeline_findings(QueryContext(spark, data_dir), use_vqsr=False)


def gvcfs_to_warehouse_recalibrated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the gVCF-to-warehouse pipeline with VQSR for sufficiently large cohorts and return the findings."""
    return _get_pipeline_findings(QueryContext(spark, data_dir), use_vqsr=True)
