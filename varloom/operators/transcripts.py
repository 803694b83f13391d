"""Mapping variants to transcript coordinates.

Positions on minus-strand transcripts are negated so that coordinates always increase from 5' to 3' and the same logic
handles both strands. Columns with ``first`` or ``last`` in their name use these strand-oriented coordinates.
"""

from pyspark.sql import DataFrame

from varloom.frames import with_columns, with_columns_no_pushdown, union_by_name
from varloom.functions.alleles import is_base_sequence, reverse_complement
from varloom.functions.proteins import translate_codons
from varloom.functions.text import common_prefix_length
from varloom.operators.intervals import overlap_join
from varloom.schemas import VARIANT_KEY

FLANK = 5000
TRANSCRIPT_BIN_WIDTH = 16_384

VARIANT_TRANSCRIPT_KEY = [*VARIANT_KEY, "transcript_id"]
TRANSCRIPT_INFO_COLUMNS = ["transcript_id", "gene_id", "symbol", "biotype"]
CONTAINS_SPAN = "(span_start >= start_pos AND span_end <= end_pos)"

_IS_FORWARD = "strand <> -1"


def exon_number_sql(position: str) -> str:
    """Return SQL for the 1-based number of the last exon that starts at or before a strand-oriented position."""
    return f"size(filter(exon_firsts, _exon_first -> _exon_first <= {position}))"


def _cumulative_exon_bases_sql(position: str, exon_number: str) -> str:
    """Return SQL counting the exonic bases at or before a strand-oriented position, given its ``exon_number_sql``."""
    bases_in_exon = f"least({position}, get(exon_lasts, {exon_number} - 1)) - get(exon_firsts, {exon_number} - 1) + 1"
    return f"IF({exon_number} = 0, 0, get(exon_offsets, {exon_number} - 1) + {bases_in_exon})"


def orient_to_strand_sql(bases: str) -> str:
    return f"IF(is_forward, {bases}, {reverse_complement(bases)})"


def build_gene_models(transcripts: DataFrame) -> DataFrame:
    """Add strand-oriented exon bounds, each exon's cDNA offset, and the cDNA offset and length of the CDS."""
    before_cds = "IF(is_forward, cds_start, -cds_end) - 1"
    cds_last = "IF(is_forward, cds_end, -cds_start)"
    return with_columns(
        transcripts,
        is_forward=_IS_FORWARD,
        is_coding="cds_start IS NOT NULL AND cds_end IS NOT NULL",
        exon_firsts="IF(is_forward, exons.start_pos, reverse(transform(exons, exon -> -exon.end_pos)))",
        exon_lasts="IF(is_forward, exons.end_pos, reverse(transform(exons, exon -> -exon.start_pos)))",
        exon_offsets="""aggregate(zip_with(exon_firsts, exon_lasts, (first, last) -> last - first + 1), array(0L),
            (offsets, length) -> array_append(offsets, element_at(offsets, -1) + length))""",
        cds_offset=f"IF(is_coding, {_cumulative_exon_bases_sql(before_cds, exon_number_sql(before_cds))}, NULL)",
        cds_length=f"{_cumulative_exon_bases_sql(cds_last, exon_number_sql(cds_last))} - cds_offset",
        cds="upper(cds_seq)",
    ).drop("exons", "cds_seq", "cds_start", "cds_end", "strand")


def _with_span(sites: DataFrame) -> DataFrame:
    """Add the affected span: REF without the prefix it shares with ALT, or the two bases flanking an insertion."""
    return with_columns(
        sites,
        ref_end="pos + length(ref) - 1",
        n_shared=common_prefix_length("ref", "alt"),
        is_insertion="n_shared = length(ref)",
        span_start="IF(is_insertion, ref_end, pos + n_shared)",
        span_end="IF(is_insertion, ref_end + 1, ref_end)",
    )


def join_nearby_transcripts(
    sites: DataFrame,
    transcripts: DataFrame,
    flank: int = FLANK,
    bin_width: int = TRANSCRIPT_BIN_WIDTH,
) -> DataFrame:
    """Join sites to the transcripts within ``flank`` bases, adding their ``relation`` and ``distance``."""
    padded_transcripts = with_columns(
        transcripts.drop("exons", "cds_seq"),
        is_forward=_IS_FORWARD,
        reach_start=f"start_pos - {flank}",
        reach_end=f"end_pos + {flank}",
    )
    return with_columns(
        overlap_join(
            _with_span(sites),
            padded_transcripts,
            ["chr"],
            ("pos", "ref_end"),
            ("reach_start", "reach_end"),
            bin_width,
        ),
        distance="greatest(start_pos - ref_end, pos - end_pos, 0)",
        relation="IF(distance = 0, 'overlap', IF((ref_end < start_pos) = is_forward, 'upstream', 'downstream'))",
    ).drop("reach_start", "reach_end")


def find_intergenic_sites(sites: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the sites with no match in ``pairs``, the output of ``join_nearby_transcripts``."""
    return sites.join(pairs.select(*VARIANT_KEY).distinct(), VARIANT_KEY, "left_anti")


def overlap_transcripts(
    sites: DataFrame, transcripts: DataFrame, flank: int = FLANK
) -> DataFrame:
    """Return one row per site and nearby transcript, or one ``intergenic`` row. ``sites`` should be materialized."""
    pairs = join_nearby_transcripts(sites, transcripts, flank)
    matched_sites = pairs.select(
        *sites.columns, *TRANSCRIPT_INFO_COLUMNS, "relation", "distance"
    )
    return union_by_name(
        matched_sites,
        with_columns(find_intergenic_sites(sites, pairs), relation="'intergenic'"),
    )


def locate_in_transcripts(
    sites: DataFrame, transcripts: DataFrame, bin_width: int = TRANSCRIPT_BIN_WIDTH
) -> DataFrame:
    """Join sites to the gene models that fully contain their affected span, and add the span's location.

    The location is given by ``exon`` or ``intron``, ``cdna_position``, ``cds_position`` and ``protein_position``.
    """

    def format_range_sql(start: str, end: str) -> str:
        return f"IF({start} = {end}, STRING({start}), concat({start}, '-', {end}))"

    def format_rank_sql(total: str) -> str:
        return f"concat(first_exon, '/', {total})"

    spans = _with_span(sites)
    gene_models = build_gene_models(transcripts)
    pairs = overlap_join(
        spans,
        gene_models,
        ["chr"],
        ("span_start", "span_start"),
        ("start_pos", "end_pos"),
        bin_width,
    )
    return with_columns(
        pairs.where(CONTAINS_SPAN),
        span_first="IF(is_forward, span_start, -span_end)",
        span_last="IF(is_forward, span_end, -span_start)",
        first_exon=exon_number_sql("span_first"),
        last_exon=f"IF(span_last > span_first, {exon_number_sql('span_last')}, first_exon)",
        starts_in_exon="span_first <= get(exon_lasts, first_exon - 1)",
        ends_in_exon="span_last <= get(exon_lasts, last_exon - 1)",
        cdna_first=f"{_cumulative_exon_bases_sql('span_first', 'first_exon')} + IF(starts_in_exon, 0, 1)",
        cdna_last=_cumulative_exon_bases_sql("span_last", "last_exon"),
        cds_first="cdna_first - cds_offset",
        cds_last="cdna_last - cds_offset",
        first_codon="(cds_first + 2) DIV 3",
        last_codon="(cds_last + 2) DIV 3",
        is_in_cds="starts_in_exon AND ends_in_exon AND cds_first >= 1 AND cds_last <= cds_length",
        exon=f"IF(first_exon = last_exon AND ends_in_exon, {format_rank_sql('size(exon_firsts)')}, NULL)",
        intron=f"IF(first_exon = last_exon AND NOT starts_in_exon, {format_rank_sql('size(exon_firsts) - 1')}, NULL)",
        cdna_position=f"IF(starts_in_exon AND ends_in_exon, {format_range_sql('cdna_first', 'cdna_last')}, NULL)",
        cds_position=f"IF(is_in_cds, {format_range_sql('cds_first', 'cds_last')}, NULL)",
        protein_position=f"IF(is_in_cds, {format_range_sql('first_codon', 'last_codon')}, NULL)",
    )


def with_coding_change(mapped_sites: DataFrame) -> DataFrame:
    """Add ``codons`` and ``amino_acids`` for variants within a single exon's coding region, flagged ``changes_cds``."""

    def format_change_sql(ref: str, alt: str) -> str:
        return f"concat({ref}, '/', IF({alt} = '', '-', {alt}))"

    changes_cds = f"""coalesce(is_in_cds AND first_exon = last_exon AND cds_last <= octet_length(cds), false)
        AND ref <> alt AND {is_base_sequence("ref")} AND {is_base_sequence("alt")}"""
    # Most variants are non-coding, so null out their coding sequence to avoid passing it downstream.
    flagged_sites = with_columns(
        with_columns_no_pushdown(mapped_sites, changes_cds=changes_cds),
        cds="IF(changes_cds, cds, NULL)",
    )
    return with_columns(
        flagged_sites,
        # The variant keeps the first n_kept bases of the CDS and replaces the next n_removed with new_bases.
        n_kept="IF(changes_cds, INT(IF(is_insertion, cds_first, cds_first - 1)), NULL)",
        n_removed="length(ref) - n_shared",
        new_bases=f"IF(changes_cds, {orient_to_strand_sql('substring(alt, n_shared + 1)')}, NULL)",
        codon_offset="IF(changes_cds, INT(3 * first_codon - 3), NULL)",
        ref_codons="substring(cds, codon_offset + 1, INT(3 * last_codon - codon_offset))",
        alt_codons="overlay(ref_codons, new_bases, n_kept - codon_offset + 1, n_removed)",
        ref_residues=translate_codons("ref_codons"),
        alt_residues=translate_codons("alt_codons"),
        codons=format_change_sql("ref_codons", "alt_codons"),
        amino_acids=f"IF(ref_residues = alt_residues, ref_residues, {format_change_sql('ref_residues', 'alt_residues')})",
    )
