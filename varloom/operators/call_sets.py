"""Multi-sample call set layout: pivot calls to one column per sample and merge shards in sorted order.

A VCF line has one cell per sample in its cohort, so the arrays collected here are bounded by the size of one line.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame

from varloom.frames import with_columns, aggregate_by
from varloom.functions.contigs import contig_rank
from varloom.functions.text import (
    format_comma_list,
    null_to_dot,
    path_segment,
    percent_decode,
)
from varloom.operators.joins import LookupTable
from varloom.operators.normalization import COHORT_OF_PATH
from varloom.operators.ranking import with_row_number
from varloom.operators.variants import restrict_contigs
from varloom.schemas import LINE_KEY, SITE_KEY
from varloom.sources.vcf import VcfFiles, unpivot_calls

CALL_FORMAT = ("GT", "AD", "DP", "GQ")


class CallSet(NamedTuple):
    """Called ``sites`` with ``ref, alts, filter``, and ``calls`` with ``sample_id, gt, gq, ad``.

    Both include the site key columns. Calls without a matching site are ignored.
    """

    sites: DataFrame
    calls: DataFrame

    @classmethod
    def from_vcfs(cls, files: VcfFiles) -> "CallSet":
        """Build a call set from unsplit multi-sample VCFs in one directory per cohort, as written by joint genotyping."""
        cohort_dir = f"regexp_replace({path_segment('path', -2)}, '[.](hard_filtered|vqsr|joint)$', '')"
        records = files.records("samples", cohort=percent_decode(cohort_dir))
        return cls(
            records.select(*SITE_KEY, "ref", "alts", "filter").distinct(),
            unpivot_calls(records, *SITE_KEY),
        )


def _join_sample_cells_sql(indexed_cells: str, n_columns: str) -> str:
    """Return SQL that sorts (``column_no``, ``cell``) structs into tab-separated cells, filling gaps with ``./.``."""
    missing_columns = (
        f"array_except(sequence(0, {n_columns} - 1), {indexed_cells}.column_no)"
    )
    no_call_cells = f"transform({missing_columns}, _gap -> named_struct('column_no', _gap, 'cell', './.'))"
    return rf"""CASE
        WHEN {n_columns} = 0 THEN NULL
        WHEN {indexed_cells} IS NULL THEN array_join(array_repeat('./.', {n_columns}), '\t')
        ELSE array_join(sort_array(concat({indexed_cells}, {no_call_cells})).cell, '\t')
    END"""


def collect_cohort_samples(members: DataFrame) -> LookupTable:
    """Return a lookup from ``cohort`` to its distinct ``samples``, sorted in byte order to match its VCF columns."""
    distinct_members = members.select("cohort", "sample_id").distinct()
    return LookupTable(
        aggregate_by(
            distinct_members, ["cohort"], samples="sort_array(collect_list(sample_id))"
        ),
        ["cohort"],
    )


def _explode_sample_columns(cohorts: LookupTable) -> DataFrame:
    return cohorts.table.selectExpr(
        "cohort",
        "size(samples) AS n_columns",
        "posexplode(samples) AS (column_no, sample_id)",
    )


def pivot_calls(calls: DataFrame, cohorts: LookupTable) -> DataFrame:
    """Pivot calls to one row per site, with ``cells`` holding every sample of the cohort in ``CALL_FORMAT``."""
    cell = f"concat_ws(':', gt, {format_comma_list('ad')}, {null_to_dot('dp')}, {null_to_dot('gq')})"
    column_lookup = LookupTable(
        _explode_sample_columns(cohorts), ["cohort", "sample_id"]
    )
    cells = with_columns(
        column_lookup.attach(calls, "column_no", "n_columns"),
        placed=f"struct(column_no, {cell} AS cell)",
    )
    # Spark uses a sort-based aggregation to collect the cells, which is fastest with the position as the first key.
    lines = aggregate_by(
        cells, ["pos", "cohort", "chr", "n_columns"], placed="collect_list(placed)"
    )
    return lines.selectExpr(
        *SITE_KEY, f"{_join_sample_cells_sql('placed', 'n_columns')} AS cells"
    )


def _select_cohort_headers(shards: VcfFiles, *header_columns: str) -> DataFrame:
    return shards.headers.table.selectExpr(
        f"{COHORT_OF_PATH} AS cohort", "path", *header_columns
    )


def collect_shard_cohorts(shards: VcfFiles) -> LookupTable:
    """Return the ``collect_cohort_samples`` lookup for the cohorts that the shards belong to."""
    return collect_cohort_samples(
        _select_cohort_headers(shards, "explode_outer(samples) AS sample_id")
    )


def merge_meta_lines(shards: VcfFiles) -> DataFrame:
    """Merge the shards' ``##`` lines per cohort in order of first appearance, keeping the first definition of each ID."""
    dedup_key = "regexp_extract(line, '(?s)^(##fileformat|##[^=]*=<ID=[^,>]*|.*)')"
    lines = with_columns(
        _select_cohort_headers(shards, "posexplode(meta_lines) AS (at, line)"),
        subject=dedup_key,
    )
    deduplicated = aggregate_by(
        lines, ["cohort", "subject"], earliest="min(struct(path, at, line))"
    )
    return aggregate_by(
        deduplicated, ["cohort"], meta_lines="sort_array(collect_list(earliest)).line"
    )


def gather_shard_records(shards: VcfFiles) -> DataFrame:
    """Return the shards' valid records on the called contigs, with a ``cohort`` column added."""
    return with_columns(restrict_contigs(shards.records()), cohort=COHORT_OF_PATH)


def align_sample_columns(
    records: DataFrame, shards: VcfFiles, cohorts: LookupTable
) -> DataFrame:
    """Reorder the ``cells`` from ``gather_shard_records`` by sample name to match the cohort's column order."""
    shard_columns = _select_cohort_headers(
        shards, "posexplode(samples) AS (at, sample_id)"
    )
    matched = shard_columns.join(
        _explode_sample_columns(cohorts), ["cohort", "sample_id"]
    )
    source_indices = aggregate_by(matched, ["path", "column_no"], at="min(at)")
    column_map = LookupTable(
        aggregate_by(
            source_indices,
            ["path"],
            moves="sort_array(collect_list(struct(column_no, at)))",
        ),
        ["path"],
    )
    remapped = with_columns(
        cohorts.attach(
            column_map.attach(records, "moves", how="left"),
            "size(samples) AS n_columns",
        ),
        own_cells=r"split(cells, '\t')",
        placed="""IF(own_cells IS NULL, NULL,
            transform(moves, move -> named_struct('column_no', move.column_no, 'cell', own_cells[move.at])))""",
    )
    cell_format = "IF(n_columns = 0, NULL, coalesce(format, 'GT'))"
    return with_columns(
        remapped,
        cells=_join_sample_cells_sql("placed", "n_columns"),
        format=cell_format,
    ).selectExpr(*records.columns)


def number_records(records: DataFrame) -> DataFrame:
    """Add ``record_no``, the row number within each cohort, ordered by karyotype, position, file and line."""
    ranked = with_columns(records, contig_rank=contig_rank("chr"))
    return with_row_number(
        ranked, ["cohort"], ["contig_rank", "pos", *LINE_KEY], "record_no"
    ).drop("contig_rank")
