"""Compute read depth along the genome without exploding reads to one row per base."""

from pyspark.sql import DataFrame

from varloom.frames import with_columns, union_by_name, aggregate_by
from varloom.functions.text import matches
from varloom.operators.intervals import (
    compute_binned_coverage,
    overlap_join,
    merge_runs_across_bins,
)
from varloom.operators.reads import SamFlag, has_flags

DEPTH_BIN_WIDTH = 65_536
_EXON_BIN_WIDTH = 512

_EXCLUDED_FLAGS = (
    SamFlag.UNMAPPED | SamFlag.SECONDARY | SamFlag.QC_FAILED | SamFlag.DUPLICATE
)


def extract_aligned_blocks(alignments: DataFrame) -> DataFrame:
    """Return the intervals covered by reads that pass the flag filter: CIGAR operations M, = and X, skipping D and N."""
    reads = alignments.where(
        f"{has_flags(none_of=_EXCLUDED_FLAGS)} AND chr IS NOT NULL AND pos IS NOT NULL"
    )
    # Fast path: nearly every read is a single match between optional clips, which needs no iteration over the CIGAR.
    clip_pattern = "(?:[0-9]{1,9}+[SH])*+"
    reads = with_columns(
        reads,
        only_match=rf"regexp_extract(cigar, r'\A{clip_pattern}([0-9]{{1,9}})M{clip_pattern}\z')",
    )
    op_length = "INT(left(operation, length(operation) - 1))"
    blocks = f"""CASE
        WHEN only_match <> '' THEN array(named_struct('start_pos', pos, 'end_pos', pos + INT(only_match) - 1))
        WHEN {matches("cigar", "(?:[0-9]{1,9}+[MIDNSHP=X])++")} THEN aggregate(
            regexp_extract_all(cigar, '[0-9]+[MDN=X]', 0),
            named_struct('at', pos, 'blocks', CAST(array() AS ARRAY<STRUCT<start_pos: BIGINT, end_pos: BIGINT>>)),
            (walk, operation) -> named_struct(
                'at', walk.at + {op_length},
                'blocks', IF(right(operation, 1) IN ('D', 'N'), walk.blocks, array_append(
                    walk.blocks, named_struct('start_pos', walk.at, 'end_pos', walk.at + {op_length} - 1)))),
            walk -> walk.blocks)
    END"""
    return reads.selectExpr("sample_id", "chr", f"inline({blocks})")


def _compute_binned_depth(alignments: DataFrame, width: int) -> DataFrame:
    # Estimate one block per four CIGAR characters, which holds for both short and long reads.
    (n_blocks,) = alignments.selectExpr(
        "coalesce(sum(greatest(octet_length(cigar) DIV 4, 1)), 0)"
    ).first()
    return compute_binned_coverage(
        extract_aligned_blocks(alignments), ["sample_id", "chr"], width, n_blocks
    ).drop("bin")


def depth_runs(alignments: DataFrame, width: int = DEPTH_BIN_WIDTH) -> DataFrame:
    """Return each sample's maximal runs of constant, non-zero depth."""
    runs = merge_runs_across_bins(
        _compute_binned_depth(alignments, width), ["sample_id", "chr", "depth"], width
    )
    return runs.select("sample_id", "chr", "start_pos", "end_pos", "depth")


def mean_coverage(
    alignments: DataFrame,
    width: int = DEPTH_BIN_WIDTH,
    samples: DataFrame | None = None,
) -> DataFrame:
    """Compute each sample's mean depth over its covered positions, not the whole genome; null if it has no coverage.

    Pass ``samples`` to avoid an extra scan of the reads for the sample IDs.
    """
    runs = _compute_binned_depth(alignments, width).selectExpr(
        "sample_id", "end_pos - start_pos + 1 AS length", "depth"
    )
    sample_ids = (
        (alignments if samples is None else samples).select("sample_id").distinct()
    )
    return aggregate_by(
        union_by_name(runs, with_columns(sample_ids, length="0L", depth="0L")),
        ["sample_id"],
        aligned_bases="sum(length * depth)",
        covered_positions="sum(length)",
        mean_coverage="try_divide(sum(length * depth), sum(length))",
        max_depth="max(depth)",
    )


def exon_coverage(
    alignments: DataFrame, transcripts: DataFrame, width: int = DEPTH_BIN_WIDTH
) -> DataFrame:
    """Compute exon coverage metrics per sample and canonical transcript, omitting pairs with no coverage."""
    # Clip each exon to start after the maximum end of the preceding exons, so overlapping positions are counted once.
    canonical = with_columns(
        transcripts.where("canonical"),
        in_order="sort_array(exons)",
        ends="in_order.end_pos",
        stretches="""transform(in_order, (exon, at) -> named_struct(
            'first', greatest(exon.start_pos, array_max(slice(ends, 1, at)) + 1), 'last', exon.end_pos))""",
        exon_bases="aggregate(stretches, 0L, (total, exon) -> total + greatest(exon.last - exon.first + 1, 0))",
    )
    exons = canonical.selectExpr(
        "transcript_id", "symbol", "exon_bases", "chr", "inline(stretches)"
    )
    overlaps = overlap_join(
        _compute_binned_depth(alignments, width),
        exons,
        ["chr"],
        ("start_pos", "end_pos"),
        ("first", "last"),
        _EXON_BIN_WIDTH,
    )
    return aggregate_by(
        with_columns(
            overlaps, length="least(end_pos, last) - greatest(start_pos, first) + 1"
        ),
        ["sample_id", "transcript_id", "symbol", "exon_bases"],
        covered_bases="sum(length)",
        bases_30x="sum(IF(depth >= 30, length, 0))",
        mean_depth="sum(length * depth) / exon_bases",
    )
