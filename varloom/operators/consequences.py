"""Predict the consequences of variants on transcripts as Sequence Ontology terms."""

from pyspark.sql import DataFrame

from varloom.frames import with_columns, union_by_name
from varloom.operators.transcripts import (
    FLANK,
    CONTAINS_SPAN,
    TRANSCRIPT_INFO_COLUMNS,
    find_intergenic_sites,
    join_nearby_transcripts,
)

_CODING_TERM = """CASE
    WHEN NOT changes_cds THEN IF(
        is_coding AND greatest(cds_first, 1) <= least(cds_last, cds_length), 'coding_sequence_variant', NULL)
    WHEN (length(alt) - length(ref)) % 3 <> 0 THEN 'frameshift_variant'
    WHEN first_codon = 1 AND NOT startswith(alt_residues, 'M') THEN 'start_lost'
    WHEN contains(alt_residues, '*') AND NOT contains(ref_residues, '*') THEN 'stop_gained'
    WHEN contains(ref_residues, '*') AND NOT contains(alt_residues, '*') THEN 'stop_lost'
    WHEN length(alt) > length(ref) THEN 'inframe_insertion'
    WHEN length(alt) < length(ref) THEN 'inframe_deletion'
    WHEN ref_residues <> alt_residues THEN 'missense_variant'
    ELSE 'synonymous_variant'
END"""

# Introns that overlap or are adjacent to the variant span, with the outer boundaries of their flanking exons.
_NEARBY_INTRONS = """transform(
    filter(sequence(first_exon - 1, last_exon), number -> number >= 1 AND number < size(exon_firsts)),
    number -> named_struct(
        'exon_before', exon_firsts[number - 1], 'first', exon_lasts[number - 1] + 1,
        'last', exon_firsts[number] - 1, 'exon_after', exon_lasts[number]))"""


def _overlaps_intron(start: str, end: str) -> str:
    return f"greatest(span_first, i.first, {start}) <= least(span_last, i.last, {end})"


def _overlaps_exon(start: str, end: str) -> str:
    return f"greatest(span_first, i.exon_before, {start}) <= least(span_last, i.exon_after, {end})"


def _intron_term_sql(term: str, *conditions: str) -> str:
    return f"IF(exists(_introns, i -> {' OR '.join(conditions)}), '{term}', NULL)"


def predict_consequences(coding_changes: DataFrame) -> DataFrame:
    """Add ``consequence`` to the output of ``with_coding_change``: all applicable terms, joined by ``&``."""
    is_exonic = "cdna_first <= cdna_last"
    terms = [
        _intron_term_sql(
            "splice_donor_variant", _overlaps_intron("i.first", "i.first + 1")
        ),
        _intron_term_sql(
            "splice_acceptor_variant", _overlaps_intron("i.last - 1", "i.last")
        ),
        _CODING_TERM,
        _intron_term_sql(
            "splice_region_variant",
            _overlaps_exon("i.first - 3", "i.first - 1"),
            _overlaps_intron("i.first + 2", "i.first + 7"),
            _overlaps_intron("i.last - 7", "i.last - 2"),
            _overlaps_exon("i.last + 1", "i.last + 3"),
        ),
        f"IF({is_exonic} AND cds_first < 1, '5_prime_UTR_variant', NULL)",
        f"IF({is_exonic} AND cds_last > cds_length, '3_prime_UTR_variant', NULL)",
        f"IF({is_exonic} AND NOT is_coding, 'non_coding_transcript_exon_variant', NULL)",
        _intron_term_sql(
            "intron_variant", _overlaps_intron("i.first + 2", "i.last - 2")
        ),
    ]
    return with_columns(
        coding_changes,
        _introns=_NEARBY_INTRONS,
        consequence=f"concat_ws('&', {', '.join(terms)})",
    ).drop("_introns")


def predict_flanking_and_intergenic(
    sites: DataFrame, transcripts: DataFrame, flank: int = FLANK
) -> DataFrame:
    """Predict ``consequence`` for nearby transcripts that do not fully contain a site, and for intergenic sites."""
    pairs = join_nearby_transcripts(sites, transcripts, flank)
    is_upstream = "IF(is_forward, span_start < start_pos, span_end > end_pos)"
    flanking = pairs.where(f"NOT {CONTAINS_SPAN}").selectExpr(
        *sites.columns,
        *TRANSCRIPT_INFO_COLUMNS,
        f"IF({is_upstream}, 'upstream_gene_variant', 'downstream_gene_variant') AS consequence",
    )
    return union_by_name(
        flanking,
        with_columns(
            find_intergenic_sites(sites, pairs), consequence="'intergenic_variant'"
        ),
    )
