"""Build the annotation table: predicted effects, population frequencies and scores per variant and transcript."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from varloom.frames import (
    with_columns,
    materialize,
    ensure_parallelism,
    union_by_name,
    aggregate_by,
)
from varloom.functions.text import is_one_of, nan_to_null
from varloom.operators import hgvs
from varloom.operators.consequences import (
    predict_flanking_and_intergenic,
    predict_consequences,
)
from varloom.operators.genome import Genome
from varloom.operators.joins import skew_join
from varloom.operators.transcripts import (
    FLANK,
    VARIANT_TRANSCRIPT_KEY,
    with_coding_change,
    locate_in_transcripts,
)
from varloom.schemas import (
    ANCESTRIES,
    ANNOTATION_KEY,
    ANNOTATIONS_SCHEMA,
    EFFECTS_SCHEMA,
    VARIANT_KEY,
)

_MAX_PUSHDOWN_RANGES = 200
_RANGE_WIDTHS = (100_000, 10**10)


@dataclass(frozen=True)
class AnnotationSources:
    """The reference tables for one genome assembly.

    If ``genome`` is set, non-coding indels also get HGVS names, and the search for a new stop codon continues past the
    original one.
    """

    transcripts: DataFrame
    population_freqs: DataFrame
    known_variants: DataFrame
    genome: Genome | None = None
    assembly: str = "GRCh38"


def select_distinct_sites(df: DataFrame) -> DataFrame:
    """Return the distinct variants of any DataFrame with the ``VARIANT_KEY`` columns."""
    return df.select(*VARIANT_KEY).distinct()


def annotate_frequencies(
    sites: DataFrame, population_freqs: DataFrame, known_variants: DataFrame
) -> DataFrame:
    """Add the maximum reported allele frequencies (overall and per ancestry), ``max_af`` and ``clin_sig``."""
    ancestry_columns = {
        f"gnomad_{ancestry}_af": f"af_{ancestry}" for ancestry in ANCESTRIES
    }
    af_columns = {"gnomad_af": "af_joint", **ancestry_columns}
    frequencies = aggregate_by(
        population_freqs,
        VARIANT_KEY,
        **{name: f"max({nan_to_null(source)})" for name, source in af_columns.items()},
    )
    significance = aggregate_by(
        known_variants.where("resource = 'clinvar' AND significance IS NOT NULL"),
        VARIANT_KEY,
        clin_sig="array_join(sort_array(collect_set(lower(significance))), '&')",
    )
    frequencies = with_columns(
        frequencies, max_af=f"greatest({', '.join(ancestry_columns)})"
    )
    return sites.join(frequencies, VARIANT_KEY, "left").join(
        significance, VARIANT_KEY, "left"
    )


def _with_variant_score(df: DataFrame, known_variants: DataFrame) -> DataFrame:
    cadd_scores = known_variants.where("resource = 'cadd'")
    return df.join(
        aggregate_by(
            cadd_scores, VARIANT_KEY, cadd_phred=f"max({nan_to_null('cadd_phred')})"
        ),
        VARIANT_KEY,
        "left",
    )


def _with_protein_scores(
    variant_transcripts: DataFrame, known_variants: DataFrame
) -> DataFrame:
    sort_key = (
        "struct(revel IS NULL, -revel, polyphen IS NULL, polyphen, sift IS NULL, sift)"
    )
    best_scores = aggregate_by(
        with_columns(
            known_variants.where("resource = 'protein_scores'"),
            revel=nan_to_null("revel"),
        ),
        VARIANT_TRANSCRIPT_KEY,
        best=f"min_by(struct(revel, polyphen, sift), {sort_key})",
    ).selectExpr(*VARIANT_TRANSCRIPT_KEY, "best.*")
    return variant_transcripts.join(best_scores, VARIANT_TRANSCRIPT_KEY, "left")


def annotate_scores(
    variant_transcripts: DataFrame, known_variants: DataFrame
) -> DataFrame:
    """Add each variant's maximum ``cadd_phred`` and, per transcript, the protein scores with the highest ``revel``."""
    return _with_protein_scores(
        _with_variant_score(variant_transcripts, known_variants), known_variants
    )


def _compute_transcript_effects(
    sites: DataFrame, sources: AnnotationSources
) -> DataFrame:
    variants, transcripts = sites, sources.transcripts
    if sources.genome:
        variants, transcripts = hgvs.with_genome_context(
            sites, transcripts, sources.genome
        )
    consequences = predict_consequences(
        with_coding_change(locate_in_transcripts(variants, transcripts))
    )
    with_hgvs = hgvs.annotate_coding_indel_hgvs(
        hgvs.annotate_substitution_hgvs(consequences)
    )
    if sources.genome:
        with_hgvs = with_columns(
            hgvs.annotate_complex_hgvs(with_hgvs),
            hgvsc="coalesce(substitution_hgvsc, complex_hgvsc)",
            hgvsp="coalesce(substitution_hgvsp, complex_hgvsp)",
        )
    else:
        with_hgvs = with_columns(
            hgvs.annotate_protein_change_hgvs(with_hgvs),
            hgvsc="coalesce(substitution_hgvsc, indel_hgvsc)",
            hgvsp="coalesce(substitution_hgvsp, change_hgvsp)",
        )
    effect_columns = [
        name
        for name in with_hgvs.columns
        if name in EFFECTS_SCHEMA and name not in sites.columns
    ]
    return with_hgvs.selectExpr(
        *sites.columns, "transcript_id", "gene_id", *effect_columns
    )


def annotate_sites(
    sites: DataFrame, sources: AnnotationSources, flank: int = FLANK
) -> DataFrame:
    """Build the 31-column annotation table for distinct sites with an ``id``: one row per site and nearby transcript.

    Variant-level annotations are joined before the rows fan out to transcripts.
    """
    with_freqs = annotate_frequencies(
        sites, sources.population_freqs, sources.known_variants
    )
    sites = ensure_parallelism(
        materialize(_with_variant_score(with_freqs, sources.known_variants)),
        "chr",
        "pos",
    )
    effects = union_by_name(
        _compute_transcript_effects(sites, sources),
        predict_flanking_and_intergenic(sites, sources.transcripts, flank),
    )
    scored = _with_protein_scores(effects, sources.known_variants)
    return with_columns(
        scored, chrom="chr", gene="gene_id", feature="transcript_id"
    ).selectExpr(*ANNOTATIONS_SCHEMA)


def summarize_annotations(annotations: DataFrame) -> DataFrame:
    """Count rows and distinct variants by consequence term, variant class, biotype and contig, and in total."""

    def label_sql(dimension: str, value: str) -> str:
        return f"named_struct('dimension', '{dimension}', 'label', {value})"

    variant_class = """CASE
        WHEN length(alt) > length(ref) THEN 'insertion'
        WHEN length(alt) < length(ref) THEN 'deletion'
        WHEN length(ref) = 1 THEN 'SNV'
        ELSE 'substitution'
    END"""
    row_labels = f"""concat(
        transform(IF(size(terms) > 0, terms, array('none')), term -> {label_sql("consequence", "term")}),
        array({label_sql("biotype", "coalesce(biotype, 'none')")}, {label_sql("total", "'all'")}))"""
    with_terms = with_columns(
        annotations, terms="array_distinct(array_remove(split(consequence, '&'), ''))"
    )
    labelled = with_terms.selectExpr(*ANNOTATION_KEY, f"inline({row_labels})")
    per_variant = aggregate_by(
        labelled, [*ANNOTATION_KEY, "dimension", "label"], n="count(*)"
    )
    # Variant class and contig are constant per variant, so derive their labels from its single 'total' row.
    all_labels = f"""IF(dimension <> 'total', array(struct(dimension, label)),
        array(struct(dimension, label), {label_sql("variant_class", variant_class)}, {label_sql("contig", "chrom")}))"""
    relabelled = per_variant.selectExpr("n", f"inline({all_labels})")
    return aggregate_by(
        relabelled, ["dimension", "label"], n_rows="sum(n)", n_variants="count(*)"
    )


def at_positions(annotations: DataFrame, positions: DataFrame) -> DataFrame:
    """Filter ``annotations`` to the rows that start at one of ``positions``.

    ``positions`` can be any size and must have only the contig and position columns. The contigs and ranges it covers
    are pushed down as predicates, so the scan can skip the rest of a sorted table.
    """
    contig_col, position_col = positions.columns
    for width in _RANGE_WIDTHS:
        binned = with_columns(
            positions.dropna(), _stretch=f"{position_col} DIV {width}"
        )
        spans_df = aggregate_by(
            binned,
            [contig_col, "_stretch"],
            first=f"min({position_col})",
            last=f"max({position_col})",
        )
        if (
            0
            < len(spans := spans_df.take(_MAX_PUSHDOWN_RANGES + 1))
            <= _MAX_PUSHDOWN_RANGES
        ):
            range_filter = " OR ".join(
                f"({position_col} >= {span['first']} AND {position_col} <= {span['last']})"
                for span in spans
            )
            annotations = annotations.where(
                is_one_of(contig_col, sorted({span[contig_col] for span in spans}))
            ).where(range_filter)
            break
    return skew_join(annotations, positions.distinct(), positions.columns, "left_semi")
