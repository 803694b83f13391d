"""Split multi-allelic VCF records into one row per ALT. None of these transformations requires a shuffle."""

from pyspark.sql import DataFrame

from varloom.frames import with_columns
from varloom.functions.genotypes import (
    to_biallelic_genotype,
    subset_array_to_alt,
    subset_text_list_to_alt,
)
from varloom.functions.text import sql_literals
from varloom.sources.vcf import unpivot_calls, with_format_indices

# Number values that the VCF specification reserves for per-allele FORMAT fields, for files that do not declare them.
RESERVED_FORMAT_NUMBERS = ("AD=R", "ADF=R", "ADR=R", "EC=A", "GL=G", "GP=G", "PL=G")


def _declared_number_sql(declarations: str, key: str) -> str:
    """Return SQL for the Number in the first ``ID=Number`` declaration that matches ``key``."""
    first_match = f"get(filter({declarations}, _declared -> startswith(_declared, concat({key}, '='))), 0)"
    return f"substring({first_match}, length({key}) + 2)"


def split_alts(records: DataFrame) -> DataFrame:
    """Explode records to one row per ``alt``, with a 1-based ``alt_index``. Records without ALTs are dropped."""
    return with_columns(
        records.selectExpr("*", "posexplode(alts) AS (alt_index, alt)"),
        alt_index="alt_index + 1",
    )


def split_info(alleles: DataFrame) -> DataFrame:
    """Subset the per-allele values in ``info`` to the row's ALT, according to the header's ``info_numbers``."""
    key = "substring_index(entry, '=', 1)"
    with_numbers = with_columns(
        alleles,
        _entries="split(info, ';')",
        _numbers=f"transform(transform(_entries, entry -> {key}), key -> {_declared_number_sql('info_numbers', 'key')})",
    )
    values = subset_text_list_to_alt(
        "substring(entry, instr(entry, '=') + 1)", "number", "alt_index"
    )
    entry = f"IF(number IN ('A', 'R', 'G') AND contains(entry, '='), concat({key}, '=', {values}), entry)"
    info = f"array_join(zip_with(_entries, _numbers, (entry, number) -> {entry}), ';')"
    return with_columns(with_numbers, info=info).drop("_entries", "_numbers")


def split_call_values(calls: DataFrame, other_alt: str = ".") -> DataFrame:
    """Subset typed ``gt``, ``ad`` and ``pl`` columns to the row's ALT. See ``to_biallelic_genotype`` for ``other_alt``."""
    return with_columns(
        calls,
        gt=to_biallelic_genotype("gt", "alt_index", other_alt),
        ad=subset_array_to_alt("ad", "R", "alt_index"),
        pl=subset_array_to_alt("pl", "G", "alt_index"),
    )


def split_calls(
    alleles: DataFrame, *passthrough_columns: str, other_alt: str = "."
) -> DataFrame:
    """Return one typed row per split record and sample. ``passthrough_columns`` must include ``alt_index``."""
    return split_call_values(unpivot_calls(alleles, *passthrough_columns), other_alt)


def split_cells(alleles: DataFrame, other_alt: str = ".") -> DataFrame:
    """Rewrite the raw sample ``cells`` for the row's ALT, keeping every FORMAT field.

    Rows must include the header's ``format_numbers``. Records with a single ALT are left unchanged.
    """
    number = _declared_number_sql(
        f"concat(array({sql_literals(RESERVED_FORMAT_NUMBERS)}), format_numbers)", "key"
    )
    with_numbers = with_columns(
        alleles,
        _numbers=f"transform(split(format, ':'), key -> IF(key = 'GT', key, {number}))",
    )
    value = f"""CASE
        WHEN get(_numbers, at) = 'GT' THEN {to_biallelic_genotype("value", "alt_index", other_alt)}
        WHEN value = '.' THEN value
        ELSE {subset_text_list_to_alt("value", "get(_numbers, at)", "alt_index")}
    END"""
    cell = f"array_join(transform(split(cell, ':'), (value, at) -> {value}), ':')"
    cells = rf"IF(size(alts) = 1, cells, array_join(transform(split(cells, '\t'), cell -> {cell}), '\t'))"
    return with_columns(with_numbers, cells=cells).drop("_numbers")


def with_genotype_list(alleles: DataFrame, other_alt: str = ".") -> DataFrame:
    """Add ``gts``: the comma-separated genotypes from the unsplit ``cells``, recoded as biallelic for the row's ALT."""
    raw_genotype = "IF(gt_at = 0, substring_index(cell, ':', 1), coalesce(get(split(cell, ':'), gt_at), '.'))"
    raw_genotypes = rf"transform(split(cells, '\t'), cell -> {raw_genotype})"
    genotypes = f"transform({raw_genotypes}, gt -> {to_biallelic_genotype('gt', 'alt_index', other_alt)})"
    with_gt_index = with_format_indices(alleles, "gt")
    return with_columns(
        with_gt_index, gts=f"coalesce(array_join({genotypes}, ','), '')"
    ).drop("format_keys", "gt_at")
