"""Queries for functional annotation of the variant store's sites and for external annotations."""

from pyspark.sql import DataFrame, SparkSession

from varloom.frames import with_columns, materialize, ensure_parallelism, union_by_name
from varloom.operators import annotation, consequences, csq, hgvs, transcripts
from varloom.operators.transcripts import VARIANT_TRANSCRIPT_KEY
from varloom.plans import annotation as jobs
from varloom.queries.laboratory import QueryContext
from varloom.sinks.tsv import write_annotation_tsv
from varloom.sources.tsv import read_annotation_tsv


def _compute_coding_changes(ctx: QueryContext, sites: DataFrame) -> DataFrame:
    return transcripts.with_coding_change(
        transcripts.locate_in_transcripts(sites, ctx["transcripts"])
    )


def annotate_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full annotation table for all sites from gene models, population frequencies and known variants."""
    ctx = QueryContext(spark, data_dir)
    sources = annotation.AnnotationSources(
        ctx["transcripts"], ctx["population_freqs"], ctx["known_variants"]
    )
    return jobs.annotate_sites(
        with_columns(ctx.sites(), id="STRING(NULL)"), sources, ctx.output("annotation")
    )


def annotate_protein_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the annotation table's HGVS protein notation for coding indels and multi-base substitutions."""
    coding_variants = annotate_sites(spark, data_dir).where(
        f"codons IS NOT NULL AND {hgvs.HAS_LONG_ALLELE}"
    )
    return coding_variants.selectExpr(
        "chrom AS chr", "pos", "ref", "alt", "feature AS transcript_id", "hgvsp"
    )


def overlap_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transcripts that overlap or flank each site."""
    ctx = QueryContext(spark, data_dir)
    return transcripts.overlap_transcripts(materialize(ctx.sites()), ctx["transcripts"])


def transcript_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's exon or intron and its cDNA, CDS and protein positions in each overlapping transcript."""
    ctx = QueryContext(spark, data_dir)
    coordinates = transcripts.locate_in_transcripts(ctx.sites(), ctx["transcripts"])
    return coordinates.select(
        *VARIANT_TRANSCRIPT_KEY,
        "exon",
        "intron",
        "cdna_position",
        "cds_position",
        "protein_position",
    )


def coding_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reference and alternate codons and amino acids for each coding variant."""
    ctx = QueryContext(spark, data_dir)
    return (
        _compute_coding_changes(ctx, ctx.sites())
        .where("changes_cds")
        .select(*VARIANT_TRANSCRIPT_KEY, "codons", "amino_acids")
    )


def predict_consequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each site's consequence for each overlapping or nearby transcript."""
    ctx = QueryContext(spark, data_dir)
    sites = ensure_parallelism(materialize(ctx.sites()), "chr", "pos")
    overlapping = consequences.predict_consequences(_compute_coding_changes(ctx, sites))
    non_overlapping = consequences.predict_flanking_and_intergenic(
        sites, ctx["transcripts"]
    )
    return union_by_name(
        *(
            df.select(*VARIANT_TRANSCRIPT_KEY, "consequence")
            for df in (overlapping, non_overlapping)
        )
    )


def hgvs_substitutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the HGVS notation for single-base substitutions."""
    ctx = QueryContext(spark, data_dir)
    annotated = hgvs.annotate_substitution_hgvs(
        _compute_coding_changes(ctx, ctx.sites().where(hgvs.IS_SUBSTITUTION))
    )
    return annotated.selectExpr(
        *VARIANT_TRANSCRIPT_KEY,
        "substitution_hgvsc AS hgvsc",
        "substitution_hgvsp AS hgvsp",
    )


def hgvs_coding_indels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the HGVS transcript notation for simple coding insertions and deletions."""
    ctx = QueryContext(spark, data_dir)
    changes = _compute_coding_changes(
        ctx, ctx.sites().where(hgvs.IS_SIMPLE_INDEL)
    ).where("changes_cds")
    return hgvs.annotate_coding_indel_hgvs(changes).selectExpr(
        *VARIANT_TRANSCRIPT_KEY, "indel_hgvsc AS hgvsc"
    )


def hgvs_complex_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the HGVS notation for all indels and multi-base substitutions in a transcript, with any protein change."""
    ctx = QueryContext(spark, data_dir)
    sites = materialize(ctx.sites().where(hgvs.IS_COMPLEX))
    sites, transcript_models = hgvs.with_genome_context(
        sites, ctx["transcripts"], ctx.genome()
    )
    changes = transcripts.with_coding_change(
        transcripts.locate_in_transcripts(sites, transcript_models)
    )
    annotated = hgvs.annotate_complex_hgvs(hgvs.annotate_coding_indel_hgvs(changes))
    return annotated.selectExpr(
        *VARIANT_TRANSCRIPT_KEY, "complex_hgvsc AS hgvsc", "complex_hgvsp AS hgvsp"
    )


def annotate_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate each site with population frequencies and clinical significance."""
    ctx = QueryContext(spark, data_dir)
    return annotation.annotate_frequencies(
        ctx.sites(), ctx["population_freqs"], ctx["known_variants"]
    )


def annotate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the precomputed pathogenicity scores for each site and nearby transcript."""
    variant_transcripts = overlap_transcripts(spark, data_dir).select(
        *VARIANT_TRANSCRIPT_KEY
    )
    return annotation.annotate_scores(
        variant_transcripts, QueryContext(spark, data_dir)["known_variants"]
    )


def annotation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count annotation rows and variants by consequence, variant class, biotype and contig."""
    return annotation.summarize_annotations(
        QueryContext(spark, data_dir)["annotations"]
    )


def pack_csq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize the annotation table as the CSQ values of an annotated VCF."""
    ctx = QueryContext(spark, data_dir)
    return jobs.publish_annotated_vcf(ctx["annotations"], ctx.output("annotated_vcf"))


def split_csq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten externally annotated VCFs into an annotation table."""
    ctx = QueryContext(spark, data_dir)
    return jobs.flatten_annotated_vcfs(
        ctx.annotated_vcfs(), ctx.output("annotation_tsv")
    )


def annotation_tsv_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the annotation table as TSV and query it in place through the ``annotation_table`` SQL view."""
    ctx = QueryContext(spark, data_dir)
    folder = write_annotation_tsv(ctx["annotations"], ctx.output("annotation_tsv"))
    read_annotation_tsv(spark, folder, view="annotation_table")
    return spark.table("annotation_table")


def annotation_store_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored annotations at the positions in the ``lookup`` region set."""
    ctx = QueryContext(spark, data_dir)
    store = jobs.AnnotationStore(spark, ctx.output("annotation_store"))
    store.load(ctx["annotations"])
    return store.at_positions(
        ctx.regions("lookup").selectExpr("chr AS chrom", "start_pos AS pos")
    )


def annotation_store_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store after merging the externally annotated VCFs twice. The merge is idempotent."""
    ctx = QueryContext(spark, data_dir)
    store = jobs.AnnotationStore(spark, ctx.output("annotation_store"))
    store.load(ctx["annotations"])
    external_annotations = csq.split_csq(ctx.annotated_vcfs())
    store.merge(external_annotations)
    store.merge(external_annotations)
    return store.read()
