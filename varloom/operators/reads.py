"""Per-sample read and alignment statistics."""

from enum import IntFlag

from pyspark.sql import DataFrame

from varloom.frames import aggregate_by


class SamFlag(IntFlag):
    """Bit masks for the SAM FLAG field."""

    NONE = 0
    PAIRED = 1
    PROPER_PAIR = 2
    UNMAPPED = 4
    MATE_UNMAPPED = 8
    READ1 = 64
    READ2 = 128
    SECONDARY = 256
    QC_FAILED = 512
    DUPLICATE = 1024
    SUPPLEMENTARY = 2048


NOT_PRIMARY = SamFlag.SECONDARY | SamFlag.SUPPLEMENTARY


def has_flags(all_of: SamFlag = SamFlag.NONE, none_of: SamFlag = SamFlag.NONE) -> str:
    """Build a SQL predicate that checks ``flag`` has every ``all_of`` bit set and no ``none_of`` bit set."""
    return f"(flag & {(all_of | none_of).value}) = {all_of.value}"


def _count_passed_sql(
    all_of: SamFlag = SamFlag.NONE, none_of: SamFlag = SamFlag.NONE
) -> str:
    return f"count_if({has_flags(all_of, none_of | SamFlag.QC_FAILED)})"


def _count_paired_sql(
    all_of: SamFlag = SamFlag.NONE, none_of: SamFlag = SamFlag.NONE
) -> str:
    return _count_passed_sql(all_of | SamFlag.PAIRED, none_of | NOT_PRIMARY)


FLAG_STATS = {
    "total": "count(*)",
    "qc_failed": f"count_if({has_flags(SamFlag.QC_FAILED)})",
    "passed": _count_passed_sql(),
    "secondary": _count_passed_sql(SamFlag.SECONDARY),
    "supplementary": _count_passed_sql(SamFlag.SUPPLEMENTARY),
    "duplicates": _count_passed_sql(SamFlag.DUPLICATE),
    "mapped": _count_passed_sql(none_of=SamFlag.UNMAPPED),
    "paired": _count_paired_sql(),
    "read1": _count_paired_sql(SamFlag.READ1),
    "read2": _count_paired_sql(SamFlag.READ2),
    "properly_paired": _count_paired_sql(SamFlag.PROPER_PAIR, none_of=SamFlag.UNMAPPED),
    "singletons": _count_paired_sql(SamFlag.MATE_UNMAPPED, none_of=SamFlag.UNMAPPED),
    "mapping_rate": f"try_divide(100 * {_count_passed_sql(none_of=SamFlag.UNMAPPED)}, {_count_passed_sql()})",
}

_PRIMARY = has_flags(none_of=NOT_PRIMARY)
_MAPPED = has_flags(none_of=NOT_PRIMARY | SamFlag.UNMAPPED)
_MISMATCH_FILTER = (
    f"FILTER (WHERE {_MAPPED} AND nm IS NOT NULL AND read_length IS NOT NULL)"
)
_INSERT_SIZE_FILTER = f"FILTER (WHERE {has_flags(SamFlag.PROPER_PAIR, none_of=NOT_PRIMARY | SamFlag.UNMAPPED)} AND tlen > 0)"
ALIGNMENT_STATS = {
    "n_reads": f"count_if({_PRIMARY})",
    "total_bases": f"sum(read_length) FILTER (WHERE {_PRIMARY})",
    "avg_length": f"avg(read_length) FILTER (WHERE {_PRIMARY})",
    "max_length": f"max(read_length) FILTER (WHERE {_PRIMARY})",
    "avg_mapq": f"avg(mapq) FILTER (WHERE {_MAPPED})",
    "n_mapq0": f"count_if({_MAPPED} AND mapq = 0)",
    "mismatches": f"sum(nm) FILTER (WHERE {_MAPPED})",
    "error_rate": f"try_divide(sum(nm) {_MISMATCH_FILTER}, sum(read_length) {_MISMATCH_FILTER})",
    "avg_insert": f"avg(tlen) {_INSERT_SIZE_FILTER}",
    "sd_insert": f"stddev_samp(tlen) {_INSERT_SIZE_FILTER}",
}


def compute_flag_stats(alignments: DataFrame) -> DataFrame:
    """Count reads by flag category. All metrics except ``total`` and ``qc_failed`` exclude QC-failed reads."""
    return aggregate_by(alignments, ["sample_id"], **FLAG_STATS)


def alignment_stats(alignments: DataFrame) -> DataFrame:
    """Summarize read length for primary reads, and MAPQ, mismatches and insert size for mapped primary reads."""
    return aggregate_by(alignments.where(_PRIMARY), ["sample_id"], **ALIGNMENT_STATS)


def compute_read_stats(alignments: DataFrame) -> DataFrame:
    """Combine ``compute_flag_stats`` and ``alignment_stats`` in a single pass, for every sample with reads."""
    return aggregate_by(alignments, ["sample_id"], **FLAG_STATS, **ALIGNMENT_STATS)


def compute_insert_size_quantiles(
    alignments: DataFrame, rank_error: float = 0.002
) -> DataFrame:
    """Estimate the 5th, 50th and 95th insert size percentiles using mergeable sketches sized by ``rank_error``."""
    pairs = alignments.where(
        f"{has_flags(SamFlag.PROPER_PAIR, none_of=SamFlag.UNMAPPED | NOT_PRIMARY)} AND tlen > 0"
    )
    quantiles = aggregate_by(
        pairs,
        ["sample_id"],
        n_pairs="count(*)",
        sizes=f"approx_percentile(tlen, array(0.05, 0.5, 0.95), {round(1 / rank_error)})",
    )
    return quantiles.selectExpr(
        "sample_id", "n_pairs", "sizes[0] AS p05", "sizes[1] AS p50", "sizes[2] AS p95"
    )
