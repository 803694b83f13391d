"""Classification and statistics for variant records (rows with ``ref`` and an ``alts`` array)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from varloom.frames import with_columns, aggregate_by
from varloom.functions.alleles import (
    TRANSITIONS,
    TRANSVERSIONS,
    allele_class,
    base_changes,
    is_placeholder,
)
from varloom.functions.contigs import CALLED_CONTIGS
from varloom.functions.text import finite_or_null, is_one_of

# A Ts/Tv ratio outside the half-open range [lower, upper) indicates a call quality problem.
EXPECTED_TSTV_RANGE = (1, 6)


def restrict_contigs(
    df: DataFrame, contigs: Sequence[str] = CALLED_CONTIGS
) -> DataFrame:
    return df.where(is_one_of("chr", contigs))


def drop_reference_blocks(records: DataFrame) -> DataFrame:
    """Keep the records with at least one non-placeholder ALT."""
    return records.where(f"exists(alts, alt -> NOT {is_placeholder('upper(alt)')})")


def classify_variants(records: DataFrame) -> DataFrame:
    """Add each record's ``variant_class``, ``n_alts``, ``transitions`` and ``transversions``.

    Placeholder ALTs are ignored. Also adds the intermediate arrays: ``real_alts``, their ``alt_classes``
    and the ``substitutions`` of the SNP alleles.
    """
    return with_columns(
        records,
        _ref="upper(ref)",
        real_alts=f"filter(transform(alts, alt -> upper(alt)), alt -> NOT {is_placeholder('alt')})",
        n_alts="size(real_alts)",
        alt_classes=f"transform(real_alts, alt -> {allele_class('_ref', 'alt')})",
        substitutions=f"""flatten(zip_with(real_alts, alt_classes,
            (alt, class) -> IF(class = 'SNP', {base_changes("_ref", "alt")}, array())))""",
        variant_class="""CASE size(array_distinct(alt_classes))
            WHEN 0 THEN 'REF' WHEN 1 THEN alt_classes[0] ELSE 'MIXED' END""",
        transitions=f"size(filter(substitutions, change -> {is_one_of('change', TRANSITIONS)}))",
        transversions=f"size(filter(substitutions, change -> {is_one_of('change', TRANSVERSIONS)}))",
    ).drop("_ref")


def with_tstv_ratio(counts: DataFrame) -> DataFrame:
    """Add ``tstv_ratio`` (null if there are no transversions) and the ``unusual_tstv`` flag."""
    return with_columns(
        counts,
        tstv_ratio="try_divide(transitions, transversions)",
        unusual_tstv=f"coalesce(tstv_ratio < {EXPECTED_TSTV_RANGE[0]} OR tstv_ratio >= {EXPECTED_TSTV_RANGE[1]}, false)",
    )


def compute_variant_stats(
    records: DataFrame, by: Sequence[str] = ("sample_id",)
) -> DataFrame:
    """Count records by class and compute the Ts/Tv ratio. A record counts once toward each class among its ALTs."""
    # A few REF/ALT combinations cover nearly all records, so pre-aggregate and classify each combination once.
    ref_alt_counts = aggregate_by(records, [*by, "ref", "alts"], n="count(*)")

    def count_records_sql(condition: str) -> str:
        return f"sum(IF({condition}, n, 0))"

    counts = aggregate_by(
        classify_variants(ref_alt_counts),
        list(by),
        n_blocks=count_records_sql("n_alts = 0"),
        n_records=count_records_sql("n_alts > 0"),
        n_multiallelic=count_records_sql("n_alts > 1"),
        n_snps=count_records_sql("array_contains(alt_classes, 'SNP')"),
        n_mnps=count_records_sql("array_contains(alt_classes, 'MNP')"),
        n_indels=count_records_sql("array_contains(alt_classes, 'INDEL')"),
        transitions="sum(n * transitions)",
        transversions="sum(n * transversions)",
    )
    return with_tstv_ratio(counts)


def variant_distributions(
    records: DataFrame, by: Sequence[str] = ("sample_id",)
) -> DataFrame:
    """Compute histograms (``metric``, ``bucket``, ``n``) of substitutions, indel lengths, site quality and depth."""
    quality_bucket = f"""CASE
        WHEN abs(qual) < 1e15 THEN STRING(floor(qual / 10) * 10)
        WHEN {finite_or_null("qual")} IS NOT NULL THEN format_string('%.0f', qual - pmod(qual, 10))
        ELSE 'NA'
    END"""

    def histogram_entry_sql(metric: str, bucket: str) -> str:
        return f"named_struct('metric', '{metric}', 'bucket', {bucket})"

    entries = f"""concat(
        transform(substitutions, change -> {histogram_entry_sql("substitution", "change")}),
        transform(
            filter(real_alts, (alt, at) -> alt_classes[at] = 'INDEL'),
            alt -> {histogram_entry_sql("indel_length", "STRING(length(alt) - length(ref))")}),
        array({histogram_entry_sql("quality", quality_bucket)}, {histogram_entry_sql("depth", "coalesce(STRING(dp), 'NA')")}))"""
    variants = classify_variants(drop_reference_blocks(records))
    return aggregate_by(
        variants.selectExpr(*by, f"inline({entries})"),
        [*by, "metric", "bucket"],
        n="count(*)",
    )
