"""Transcript-level and protein-level HGVS notation for variants (den Dunnen et al. 2016)."""

from pyspark.sql import DataFrame

from varloom.frames import (
    with_columns,
    materialize,
    ensure_parallelism,
    aggregate_by,
    run_concurrently,
)
from varloom.functions.alleles import is_base_sequence
from varloom.functions.proteins import (
    to_three_letter,
    truncate_after_first_stop,
    translate_codons,
)
from varloom.functions.text import is_one_of, common_prefix_length, common_suffix_length
from varloom.operators.genome import Genome
from varloom.operators.left_alignment import left_align, right_align
from varloom.operators.transcripts import exon_number_sql, orient_to_strand_sql
from varloom.schemas import VARIANT_KEY

IS_SUBSTITUTION = (
    f"({is_one_of('ref', 'ACGT')} AND {is_one_of('alt', 'ACGT')} AND ref <> alt)"
)
IS_SIMPLE_INDEL = "(ref <> alt AND (startswith(ref, alt) OR startswith(alt, ref)))"
IS_COMPLEX = f"(NOT {IS_SUBSTITUTION} AND ref <> alt AND {is_base_sequence('ref')} AND {is_base_sequence('alt')})"
HAS_LONG_ALLELE = "(length(ref) > 1 OR length(alt) > 1)"

_HGVSC_PREFIX = "concat(transcript_id, IF(is_coding, ':c.', ':n.'))"


def _derive_result_column(
    rows: DataFrame, result_col: str, /, **exprs: str
) -> DataFrame:
    """Add the ``exprs`` columns in order, then drop all of them except ``result_col``."""
    return with_columns(rows, **exprs).drop(
        *(name for name in exprs if name != result_col)
    )


def _with_hgvs_position(rows: DataFrame, position: str, output_col: str) -> DataFrame:
    """Add the HGVS notation for a strand-oriented position, such as ``76``, ``-12``, ``*5`` or ``88+2``."""
    notation_sql = """concat(
        IF(_number < 1, STRING(_number - 1), IF(_beyond > 0, concat('*', _beyond), STRING(_number))),
        IF(_offset > 0, concat('+', _offset), IF(_offset < 0, STRING(_offset), '')))"""
    return _derive_result_column(
        rows,
        output_col,
        _exon=f"IF({position} IS NULL, NULL, greatest({exon_number_sql(position)}, 1))",
        _after=f"{position} - get(exon_lasts, _exon - 1)",
        _before=f"get(exon_firsts, _exon) - {position}",
        _offset="CASE WHEN _after <= 0 OR _before IS NULL THEN 0 WHEN _after <= _before THEN _after ELSE -_before END",
        _number="""get(exon_offsets, _exon) - coalesce(cds_offset, 0)
            + CASE WHEN _offset = 0 THEN _after WHEN _offset > 0 THEN 0 ELSE 1 END""",
        _beyond="_number - coalesce(cds_length, element_at(exon_offsets, -1))",
        **{output_col: notation_sql},
    )


def annotate_substitution_hgvs(changes: DataFrame) -> DataFrame:
    """Add ``substitution_hgvsc`` and ``substitution_hgvsp`` to ``with_coding_change`` rows; null for other variants."""
    with_position = _with_hgvs_position(
        with_columns(changes, _at=f"IF({IS_SUBSTITUTION}, span_first, NULL)"),
        "_at",
        "_place",
    )
    base_change = f"{orient_to_strand_sql('ref')}, '>', {orient_to_strand_sql('alt')}"
    ref_aa = to_three_letter("ref_residues")
    alt_aa = to_three_letter("alt_residues")
    return with_columns(
        with_position,
        substitution_hgvsc=f"IF(_at IS NULL, NULL, concat({_HGVSC_PREFIX}, _place, {base_change}))",
        substitution_hgvsp=f"""CASE
            WHEN _at IS NULL OR NOT changes_cds THEN NULL
            WHEN ref_residues = alt_residues THEN concat('p.', {ref_aa}, first_codon, '=')
            WHEN first_codon = 1 THEN 'p.Met1?'
            ELSE concat('p.', {ref_aa}, first_codon, {alt_aa}, IF(ref_residues = '*', 'extTer?', ''))
        END""",
    ).drop("_at", "_place")


def annotate_coding_indel_hgvs(changes: DataFrame) -> DataFrame:
    """Add ``indel_hgvsc`` to ``with_coding_change`` rows that are pure insertions or deletions of coding bases.

    The indel is shifted to its most 3' equivalent position in the coding sequence. The shift is the length of the
    common prefix of the downstream sequence with and without the inserted or deleted bases.
    """

    def range_sql(end: str) -> str:
        return (
            f"IF(_length = 1, STRING({end}), concat({end} - _length + 1, '_', {end}))"
        )

    return _derive_result_column(
        changes,
        "indel_hgvsc",
        _length="abs(length(alt) - length(ref))",
        _shorter=f"IF(changes_cds AND {IS_SIMPLE_INDEL}, substring(cds, n_kept + n_removed + 1), NULL)",
        _longer="IF(_shorter IS NULL, NULL, concat(new_bases, substring(cds, n_kept + 1)))",
        _shift=f"IF(_shorter IS NULL, NULL, {common_prefix_length('_longer', '_shorter')})",
        _kept="n_kept + _shift",
        _moved="substring(_longer, _shift + 1, _length)",
        indel_hgvsc=f"""concat(transcript_id, ':c.', CASE
            WHEN _shift IS NULL THEN NULL
            WHEN n_removed > 0 THEN concat({range_sql("_kept + _length")}, 'del')
            WHEN endswith(left(cds, _kept), _moved) THEN concat({range_sql("_kept")}, 'dup')
            ELSE concat(_kept, '_', IF(_kept = length(cds), '*1', STRING(_kept + 1)), 'ins', _moved)
        END)""",
    )


def annotate_protein_change_hgvs(changes: DataFrame) -> DataFrame:
    """Add ``change_hgvsp`` to ``with_coding_change`` rows with a multi-base allele; null for other variants.

    The original and edited coding sequences are translated, reading through stop codons, and the notation describes
    the first difference. No reference genome is used, so a new stop beyond the coding sequence is written ``Ter?``.
    """

    def translate_sql(bases: str) -> str:
        return translate_codons(f"left({bases}, length({bases}) - length({bases}) % 3)")

    def residue_sql(position: str) -> str:
        return (
            f"concat({to_three_letter(f'substring(_old, {position}, 1)')}, {position})"
        )

    return _derive_result_column(
        changes,
        "change_hgvsp",
        _cds=f"IF(changes_cds AND {HAS_LONG_ALLELE}, cds, NULL)",
        _edited="overlay(_cds, new_bases, n_kept + 1, n_removed)",
        _old=translate_sql("_cds"),
        _new=translate_sql("_edited"),
        _at=f"IF(_old IS NULL, NULL, {common_prefix_length('_old', '_new')} + 1)",
        _old_rest="substring(_old, _at)",
        _new_rest="substring(_new, _at)",
        _same_end=f"IF(_at IS NULL, NULL, {common_suffix_length('_old_rest', '_new_rest')})",
        _n_lost="length(_old_rest) - _same_end",
        _added="regexp_extract(left(_new_rest, length(_new_rest) - _same_end), '^[^*]*[*]?', 0)",
        _kind="""CASE
            WHEN _at IS NULL THEN NULL
            WHEN _old_rest = '' THEN '='
            WHEN _new_rest = '' THEN '?'
            WHEN _at = 1 THEN 'Met1?'
            WHEN startswith(_old_rest, '*') THEN 'extTer?'
            WHEN startswith(_new_rest, '*') THEN ''
            WHEN (length(alt) - length(ref)) % 3 <> 0 THEN 'fsTer'
            WHEN _added = '' THEN 'del'
            WHEN _n_lost = 0 THEN IF(endswith(left(_old, _at - 1), _added), 'dup', 'ins')
            WHEN _n_lost = 1 AND length(_added) = 1 THEN ''
            ELSE 'delins'
        END""",
        _from="_at - CASE _kind WHEN 'dup' THEN length(_added) WHEN 'ins' THEN 1 ELSE 0 END",
        _to="_at + CASE WHEN _kind = 'dup' THEN -1 WHEN _kind IN ('del', 'delins') THEN _n_lost - 1 ELSE 0 END",
        _where=f"concat({residue_sql('_from')}, IF(_from = _to, '', concat('_', {residue_sql('_to')})))",
        _new_stop="IF(contains(_new_rest, '*'), STRING(instr(_new_rest, '*')), '?')",
        change_hgvsp=f"""concat('p.', CASE
            WHEN _kind IN ('=', '?', 'Met1?') THEN _kind
            WHEN _kind IN ('del', 'dup') THEN concat(_where, _kind)
            WHEN _kind IN ('ins', 'delins') THEN concat(_where, _kind, {to_three_letter("_added")})
            ELSE concat(_where, {to_three_letter("left(_new_rest, 1)")}, _kind, IF(_kind = 'fsTer', _new_stop, ''))
        END)""",
    )


def _with_left_and_right_alignments(sites: DataFrame, genome: Genome) -> DataFrame:
    """Add ``leftmost`` and ``rightmost``: the left- and right-aligned minimal edit (``start``, ``removed``, ``added``).

    An insertion goes before ``start``. A site whose REF does not match the reference genome is trimmed but not shifted.
    """

    def with_minimal_edit(aligned: DataFrame, output_col: str) -> DataFrame:
        removed, added = (
            f"left({column}, length({column}) - _tail)"
            for column in ("_ref_rest", "_alt_rest")
        )
        return _derive_result_column(
            aligned,
            output_col,
            _head=common_prefix_length("norm_ref", "norm_alt"),
            _ref_rest="substring(norm_ref, _head + 1)",
            _alt_rest="substring(norm_alt, _head + 1)",
            _tail=common_suffix_length("_ref_rest", "_alt_rest"),
            **{
                output_col: f"named_struct('start', norm_pos + _head, 'removed', {removed}, 'added', {added})"
            },
        ).drop("norm_pos", "norm_ref", "norm_alt", "status")

    left_aligned, right_aligned = run_concurrently(
        sites.sparkSession,
        lambda: with_minimal_edit(left_align(sites, genome), "leftmost"),
        lambda: with_minimal_edit(
            right_align(sites.select(*VARIANT_KEY).distinct(), genome), "rightmost"
        ),
    )
    return left_aligned.join(right_aligned, VARIANT_KEY)


def _with_three_prime_utr(transcripts: DataFrame, genome: Genome) -> DataFrame:
    """Add ``trailer``: the spliced 3' UTR, which is searched for a new stop codon after a stop loss or frameshift."""
    coding_transcripts = transcripts.where(
        "cds_start IS NOT NULL AND cds_end IS NOT NULL"
    )
    utr_intervals = coding_transcripts.selectExpr(
        "*", "explode(exons) AS exon"
    ).selectExpr(
        "transcript_id",
        "chr",
        "strand <> -1 AS is_forward",
        "IF(is_forward, greatest(exon.start_pos, cds_end + 1), exon.start_pos) AS low",
        "IF(is_forward, exon.end_pos, least(exon.end_pos, cds_start - 1)) AS high",
    )
    spliced = aggregate_by(
        genome.fetch(utr_intervals.where("low <= high"), "low", "high"),
        ["transcript_id", "is_forward"],
        bases="array_join(sort_array(collect_list(struct(low, bases))).bases, '')",
    )
    utr_sequences = spliced.selectExpr(
        "transcript_id", f"{orient_to_strand_sql('bases')} AS trailer"
    )
    return transcripts.join(utr_sequences, "transcript_id", "left")


def with_genome_context(
    sites: DataFrame, transcripts: DataFrame, genome: Genome
) -> list[DataFrame]:
    """Return materialized sites and transcripts with the genome-derived columns ``annotate_complex_hgvs`` requires."""
    return run_concurrently(
        sites.sparkSession,
        lambda: ensure_parallelism(
            materialize(_with_left_and_right_alignments(sites, genome)), "chr", "pos"
        ),
        lambda: materialize(_with_three_prime_utr(transcripts, genome)),
    )


def _with_edit_hgvsc(changes: DataFrame) -> DataFrame:
    """Add ``_edit_hgvsc``, using the representation closest to the transcript's 3' end."""
    edits = with_columns(
        changes,
        _edit=f"IF({IS_COMPLEX}, IF(is_forward, rightmost, leftmost), NULL)",
        _n_removed="length(_edit.removed)",
        _n_added="length(_edit.added)",
        # An insertion that can shift by at least its own length duplicates the preceding bases.
        _is_dup="_n_removed = 0 AND rightmost.start - leftmost.start >= _n_added",
        _start="IF(is_forward, _edit.start, 1 - _edit.start - _n_removed)",
        _first="CASE WHEN _is_dup THEN _start - _n_added WHEN _n_removed = 0 THEN _start - 1 ELSE _start END",
        _last="CASE WHEN _is_dup THEN _start - 1 WHEN _n_removed = 0 THEN _start ELSE _start + _n_removed - 1 END",
    )
    with_positions = _with_hgvs_position(
        _with_hgvs_position(edits, "_first", "_from"), "_last", "_to"
    )
    inserted_bases = orient_to_strand_sql("_edit.added")
    hgvsc_sql = f"""concat({_HGVSC_PREFIX}, IF(_first = _last, _from, concat(_from, '_', _to)), CASE
        WHEN _is_dup THEN 'dup'
        WHEN _n_removed = 0 THEN concat('ins', {inserted_bases})
        WHEN _n_added = 0 THEN 'del'
        WHEN _n_removed = 1 AND _n_added = 1 THEN concat({orient_to_strand_sql("_edit.removed")}, '>', {inserted_bases})
        ELSE concat('delins', {inserted_bases})
    END)"""
    return with_positions.selectExpr(*changes.columns, f"{hgvsc_sql} AS _edit_hgvsc")


def _compare_proteins(changes: DataFrame) -> DataFrame:
    """Compare the reference and altered proteins, each from the first changed codon to its first stop codon.

    ``_at`` is the first differing residue, and ``_old_rest`` and ``_new_rest`` are the sequences from there on. After
    trimming their common suffix, ``_n_lost`` residues are replaced by those in ``_added``.
    """
    suffix_length = common_suffix_length("_old_rest", "_new_rest")
    ref_downstream = "IF(_is_frameshift, left(_rest, length(_new_bases) + 3), _rest)"
    return with_columns(
        changes,
        _is_frameshift="(length(alt) - length(ref)) % 3 <> 0",
        _stops_early="contains(alt_residues, '*') AND NOT contains(ref_residues, '*')",
        _reads_on="contains(ref_residues, '*') AND NOT contains(alt_residues, '*')",
        _message=f"""IF(changes_cds AND {IS_COMPLEX},
            concat_ws('', cds, IF(octet_length(cds) = cds_length, trailer, NULL)), NULL)""",
        _rest="""IF(length(ref) = length(alt) AND NOT _reads_on,
            left(_message, 0), substring(_message, codon_offset + length(ref_codons) + 1))""",
        _new_bases=truncate_after_first_stop("concat(alt_codons, _rest)"),
        _old=translate_codons(
            truncate_after_first_stop(f"concat(ref_codons, {ref_downstream})")
        ),
        _new=translate_codons("_new_bases"),
        _same=f"IF(_rest IS NULL, NULL, {common_prefix_length('_old', '_new')})",
        _at="INT(first_codon + _same)",
        _old_rest="substring(_old, _same + 1)",
        _new_rest="substring(_new, _same + 1)",
        _same_end=f"IF(_rest IS NULL OR _stops_early OR _reads_on, 0, {suffix_length})",
        _n_lost="IF(_stops_early, INT(greatest(last_codon - _at + 1, 0)), length(_old_rest) - _same_end)",
        _added="left(_new_rest, length(_new_rest) - _same_end)",
    )


def _with_complex_hgvsp(changes: DataFrame) -> DataFrame:
    """Add ``complex_hgvsp``. A new stop codon beyond the end of the transcript is written ``Ter?``."""

    def residue_sql(position: str) -> str:
        codon = f"substring(_message, 3 * {position} - 2, 3)"
        return f"concat({to_three_letter(translate_codons(codon))}, {position})"

    preceding_residues = translate_codons(
        "right(left(_message, 3 * (_at - 1)), 3 * length(_added))"
    )
    classified = with_columns(
        _compare_proteins(changes),
        _kind=f"""CASE
            WHEN _rest IS NULL THEN NULL
            WHEN _old_rest = '' THEN '='
            WHEN _at = 1 THEN 'start'
            WHEN startswith(_new_rest, '*') THEN 'Ter'
            WHEN startswith(_old_rest, '*') THEN 'ext'
            WHEN _is_frameshift THEN 'fs'
            WHEN _added = '' THEN 'del'
            WHEN _n_lost = 0 THEN IF({preceding_residues} = _added, 'dup', 'ins')
            WHEN _n_lost = 1 AND length(_added) = 1 THEN ''
            ELSE 'delins'
        END""",
        _from="""CASE _kind
            WHEN '=' THEN INT(first_codon) WHEN 'dup' THEN _at - length(_added) WHEN 'ins' THEN _at - 1 ELSE _at END""",
        _to="""CASE _kind
            WHEN '=' THEN INT(last_codon) WHEN 'dup' THEN _at - 1
            ELSE IF(_kind IN ('del', 'delins'), _at + _n_lost - 1, _at) END""",
        _where=f"concat({residue_sql('_from')}, IF(_from = _to, '', concat('_', {residue_sql('_to')})))",
        _first_new=to_three_letter("IF(_new_rest = '', 'X', left(_new_rest, 1))"),
        _new_stop="IF(endswith(_new_rest, '*'), length(_new_rest), NULL)",
    )
    hgvsp_sql = f"""IF(_kind = 'start', 'p.Met1?', concat('p.', _where, CASE
        WHEN _kind = 'ext' THEN concat(_first_new, 'extTer', coalesce(STRING(_new_stop - 1), '?'))
        WHEN _kind = 'fs' THEN concat(_first_new, 'fsTer', coalesce(STRING(_new_stop), '?'))
        WHEN _kind IN ('=', 'Ter', 'dup') THEN _kind
        ELSE concat(_kind, {to_three_letter("_added")}, IF(_reads_on AND _new_stop IS NULL, 'extTer?', ''))
    END))"""
    return classified.selectExpr(*changes.columns, f"{hgvsp_sql} AS complex_hgvsp")


def annotate_complex_hgvs(changes: DataFrame) -> DataFrame:
    """Add ``complex_hgvsc`` and ``complex_hgvsp`` for variants other than single-base substitutions.

    Expects the output of ``annotate_coding_indel_hgvs`` for sites and transcripts prepared by ``with_genome_context``.
    """
    annotated = _with_complex_hgvsp(_with_edit_hgvsc(changes))
    return with_columns(
        annotated, complex_hgvsc="coalesce(indel_hgvsc, _edit_hgvsc)"
    ).drop("_edit_hgvsc")
