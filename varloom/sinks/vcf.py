"""Writers for position-sorted, gzip-compressed VCF."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from varloom.frames import with_columns, single_row_df
from varloom.functions.contigs import contig_rank
from varloom.functions.text import literal, sql_literals, null_to_dot
from varloom.sinks.text_files import write_files
from varloom.sinks.versions import Version, VersionedFolder

FILE_FORMAT_LINE = "##fileformat=VCFv4.2"

# The eight fixed VCF columns, mapped to their source table columns.
SITE_COLUMNS = {
    "#CHROM": "chr",
    "POS": "pos",
    "ID": "id",
    "REF": "ref",
    "ALT": "alt",
    "QUAL": "qual",
    "FILTER": "filter",
    "INFO": "info",
}

# Number, type and description of the INFO and FORMAT keys that this package writes.
INFO_KEYS = {
    "END": ("1", "Integer", "Last position of the record"),
    "AC": ("A", "Integer", "Copies of each ALT among the called genotypes"),
    "AN": ("1", "Integer", "Alleles in the called genotypes"),
    "DP": ("1", "Integer", "Depth summed over all samples"),
    "QD": ("1", "Float", "Site quality over the depth of the carriers"),
    "MQ": ("1", "Float", "Root mean square of the mapping quality"),
    "MQRankSum": ("1", "Float", "Rank sum score of ALT against REF mapping quality"),
    "ReadPosRankSum": (
        "1",
        "Float",
        "Rank sum score of ALT against REF position in the read",
    ),
    "FS": ("1", "Float", "Phred-scaled Fisher p-value of strand bias"),
    "SOR": ("1", "Float", "Symmetric odds ratio of strand bias"),
    "VQSLOD": ("1", "Float", "Learned log-odds of being a true variant"),
}
FORMAT_KEYS = {
    "GT": ("1", "String", "Genotype"),
    "AD": ("R", "Integer", "Reads per allele"),
    "DP": ("1", "Integer", "Depth"),
    "GQ": ("1", "Integer", "Genotype quality"),
    "PL": ("G", "Integer", "Phred-scaled genotype likelihoods"),
    "SB": (
        "4",
        "Integer",
        "Reads on REF forward, REF reverse, ALT forward and ALT reverse",
    ),
}


def build_header_lines(section: str, keys: Sequence[str]) -> list[str]:
    """Build the header lines that declare ``keys`` for the ``INFO`` or ``FORMAT`` section."""
    definitions = {"INFO": INFO_KEYS, "FORMAT": FORMAT_KEYS}[section]
    return [
        '##{}=<ID={},Number={},Type={},Description="{}">'.format(
            section, key, *definitions[key]
        )
        for key in keys
    ]


def info_field_expr(**value_exprs: str) -> str:
    """Build the INFO field from one SQL expression per key. Nulls are omitted; the result is null if all are null."""
    entries = ", ".join(
        f"concat('{key}=', {expr})" for key, expr in value_exprs.items()
    )
    return f"nullif(concat_ws(';', {entries}), '')"


def write_vcf_files(
    records: DataFrame,
    headers: DataFrame,
    folder: str,
    tie_breakers: Sequence[str],
    in_parts: bool,
    **overrides: str,
) -> int:
    """Write VCFs in karyotypic and position order and return the number of records.

    ``headers`` has ``file``, ``meta_lines`` and ``samples``, which is null for a file without a FORMAT column.
    ``records`` has ``file``, ``chr`` and ``pos``. Each of ``SITE_COLUMNS``, ``format`` and ``cells`` uses the matching
    SQL expression in ``overrides``, falls back to the column of the same name, and is otherwise treated as missing.
    """
    field_exprs = {name: name for name in records.columns} | overrides
    fields = [
        null_to_dot(field_exprs.get(name, "NULL")) for name in SITE_COLUMNS.values()
    ]
    fields += [field_exprs[name] for name in ("format", "cells") if name in field_exprs]
    file_format_lines = "filter(meta_lines, line -> startswith(line, '##fileformat'))"
    header_expr = rf"""concat_ws('\n',
        coalesce(get({file_format_lines}, 0), '{FILE_FORMAT_LINE}'),
        array_except(meta_lines, {file_format_lines}),
        concat_ws('\t', {sql_literals(SITE_COLUMNS)}, array_prepend(samples, 'FORMAT')))"""
    return write_files(
        with_columns(records, contig_rank=contig_rank("chr")),
        rf"concat_ws('\t', {', '.join(fields)})",
        with_columns(headers, header=header_expr),
        folder,
        order=["contig_rank", "chr", "pos", *tie_breakers],
        compress=True,
        part_suffix=".vcf.gz" if in_parts else None,
    )


def publish_vcfs(
    records: DataFrame,
    headers: DataFrame,
    root: str,
    tie_breakers: Sequence[str] = (),
    **overrides: str,
) -> Version:
    """Publish each VCF from ``write_vcf_files`` as a folder of part files to avoid a single-task bottleneck."""
    with VersionedFolder(records.sparkSession, root).publish() as version:
        version.record["rows"] = write_vcf_files(
            records, headers, version.path, tie_breakers, in_parts=True, **overrides
        )
    return version


def publish_sites_vcf(
    sites: DataFrame, root: str, name: str, meta_lines: Sequence[str] = ()
) -> Version:
    """Publish a sites-only VCF (no sample columns)."""
    header = single_row_df(
        sites.sparkSession,
        file=literal(name),
        meta_lines=f"array({sql_literals([FILE_FORMAT_LINE, *meta_lines])})",
        samples="CAST(NULL AS ARRAY<STRING>)",
    )
    return publish_vcfs(
        with_columns(sites, file=literal(name)), header, root, ["ref", "alt"]
    )
