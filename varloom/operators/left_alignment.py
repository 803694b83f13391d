"""Allele normalization to the parsimonious, left-aligned representation (Tan, Abecasis and Kang 2015).

Shifting base by base is equivalent to prepending the upstream reference flank to both REF and ALT and trimming their
common suffix and prefix. Each distinct allele is first aligned with a short flank. The few that exhaust it, in long
repeats, are retried with much longer flanks until all have converged, so the shift distance is unbounded.
"""

from pyspark.sql import DataFrame

from varloom.frames import (
    with_columns,
    with_columns_no_pushdown,
    materialize_with_metrics,
    union_by_name,
)
from varloom.functions.alleles import is_base_sequence
from varloom.functions.text import common_prefix_length, common_suffix_length
from varloom.operators.genome import MISSING_BASE, Genome
from varloom.operators.joins import skew_join
from varloom.schemas import VARIANT_KEY

INITIAL_FLANK = 128
_FLANK_GROWTH_FACTOR = 64
_MAX_FLANK = 1 << 20

_IS_ALIGNABLE = (
    f"({is_base_sequence('ref')} AND {is_base_sequence('alt')} AND ref <> alt)"
)


def _shift_left(alleles: DataFrame, genome: Genome, flank: int) -> DataFrame:
    """Shift ``norm_pos``, ``norm_ref`` and ``norm_alt`` left by up to ``flank`` bases."""
    can_shift = "length(norm_ref) <> length(norm_alt) AND right(norm_ref, 1) = right(norm_alt, 1)"
    with_reference = genome.fetch(
        alleles,
        f"norm_pos - IF({can_shift}, {flank}, 0)",
        "norm_pos + length(norm_ref) - 1",
    )
    with_trim_lengths = with_columns(
        with_reference,
        agrees="endswith(bases, norm_ref)",
        flank=f"substring_index(left(bases, length(bases) - length(norm_ref)), '{MISSING_BASE}', -1)",
        long_ref="concat(flank, norm_ref)",
        long_alt="concat(flank, norm_alt)",
        shorter="least(length(long_ref), length(long_alt))",
        shared_end=common_suffix_length("long_ref", "long_alt"),
        cut_end="least(shared_end, shorter - 1)",
        cut_start=f"least(length(flank) + {common_prefix_length('norm_ref', 'norm_alt')}, shorter - cut_end - 1)",
        new_pos="norm_pos - length(flank) + cut_start",
    ).drop("norm_pos", "norm_ref", "norm_alt")

    def trim_sql(allele: str) -> str:
        return f"substring(long_{allele}, cut_start + 1, length(long_{allele}) - cut_start - cut_end)"

    return with_columns_no_pushdown(
        with_trim_lengths,
        norm_pos="IF(agrees, new_pos, pos)",
        norm_ref=f"IF(agrees, {trim_sql('ref')}, ref)",
        norm_alt=f"IF(agrees, {trim_sql('alt')}, alt)",
        moves_on=f"agrees AND shared_end = shorter AND NOT contains(bases, '{MISSING_BASE}')",
    ).select(*VARIANT_KEY, "norm_pos", "norm_ref", "norm_alt", "agrees", "moves_on")


def _compute_corrections(variants: DataFrame, genome: Genome, flank: int) -> DataFrame:
    """Return the distinct alleles that change under normalization or whose REF does not match the reference genome."""
    distinct_alleles = variants.select(*VARIANT_KEY).distinct().where(_IS_ALIGNABLE)
    pending = with_columns(
        distinct_alleles, norm_pos="pos", norm_ref="ref", norm_alt="alt"
    )
    converged = []
    while True:
        shifted = _shift_left(pending, genome, flank).where(
            "norm_pos <> pos OR norm_ref <> ref OR NOT agrees"
        )
        shifted, metrics = materialize_with_metrics(
            shifted, moving="count_if(moves_on)"
        )
        converged.append(shifted.where("NOT moves_on").drop("moves_on"))
        if not metrics["moving"]:
            return union_by_name(*converged)
        pending = shifted.where("moves_on").drop("agrees", "moves_on")
        flank = min(flank * _FLANK_GROWTH_FACTOR, _MAX_FLANK)


def left_align(
    variants: DataFrame, genome: Genome, flank: int = INITIAL_FLANK
) -> DataFrame:
    """Add ``norm_pos``, ``norm_ref``, ``norm_alt`` and ``status`` to rows with one upper-case ALT each.

    ``status`` is ``changed``, ``unchanged``, ``skipped`` (the allele is symbolic or equals REF) or ``mismatch`` (REF
    does not match the reference genome). The last two leave the allele as is. Only alleles that need a correction are
    joined back.
    """
    return with_columns(
        skew_join(
            variants, _compute_corrections(variants, genome, flank), VARIANT_KEY, "left"
        ),
        norm_pos="coalesce(norm_pos, pos)",
        norm_ref="coalesce(norm_ref, ref)",
        norm_alt="coalesce(norm_alt, alt)",
        status=f"""CASE
            WHEN agrees THEN 'changed'
            WHEN NOT agrees THEN 'mismatch'
            WHEN {_IS_ALIGNABLE} THEN 'unchanged'
            ELSE 'skipped'
        END""",
    ).drop("agrees")


def normalize_alleles(variants: DataFrame, genome: Genome) -> DataFrame:
    """Left-align ``pos``, ``ref`` and ``alt``, keeping the originals in ``old_pos``, ``old_ref`` and ``old_alt``."""
    columns = ("pos", "ref", "alt")
    aligned = left_align(variants, genome).withColumnsRenamed(
        {column: f"old_{column}" for column in columns}
    )
    return aligned.withColumnsRenamed({f"norm_{column}": column for column in columns})


def right_align(variants: DataFrame, genome: Genome) -> DataFrame:
    """Like ``left_align``, but return the right-aligned representation, in which an indel's anchor base comes last."""

    def mirror(df: DataFrame, prefix: str = "") -> DataFrame:
        pos, ref, alt = (prefix + column for column in ("pos", "ref", "alt"))
        return with_columns(
            df,
            **{
                pos: f"2 - {pos} - length({ref})",
                ref: f"reverse({ref})",
                alt: f"reverse({alt})",
            },
        )

    return mirror(mirror(left_align(mirror(variants), genome.mirrored())), "norm_")
