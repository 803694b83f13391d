"""Shared test helpers."""

import gzip
import math
import os
import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from varloom.operators.genome import Genome
from varloom.schemas import GENOME_TILES_SCHEMA, Schema, to_ddl
from varloom.sinks.versions import VersionedFolder
from varloom.sources.tables import INPUT_SCHEMAS


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def connect_duckdb(input_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB with the input tables registered via Arrow, since Parquet statistics omit NaN."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        path = Path(input_dir, f"{name}.parquet")
        if path.exists():
            connection.register(name, pq.read_table(path))
    return connection


def run_sql(sql: str, input_dir: str) -> pa.Table:
    with connect_duckdb(input_dir) as connection:
        return connection.sql(sql).to_arrow_table()


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort rows in an order that is robust to floating-point rounding error."""
    sort_keys = sorted(
        (pa.types.is_floating(field.type), field.name) for field in table.schema
    )
    order_by = ", ".join(
        f'"{name}"::FLOAT' if is_float else f'"{name}"' for is_float, name in sort_keys
    )
    with duckdb.connect() as connection:
        return connection.from_arrow(table).order(order_by).to_arrow_table()


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def diff_tables(actual: pa.Table, expected: pa.Table) -> str:
    """Describe the first mismatch, ignoring row order and rounding error. Return an empty string if there is none."""
    if actual.column_names != expected.column_names:
        return f"columns {actual.column_names} instead of {expected.column_names}"
    sorted_actual = _sort_table(actual)
    sorted_expected = _sort_table(expected)
    row_counts = f"{len(sorted_actual)} rows against {len(sorted_expected)}"
    for name in sorted_actual.column_names:
        if not sorted_actual[name].equals(sorted_expected[name]):
            for i, pair in enumerate(
                zip(sorted_actual[name].to_pylist(), sorted_expected[name].to_pylist())
            ):
                if not _values_match(*pair):
                    return f"{row_counts}; {name} differs: {sorted_actual.take([i]).to_pylist()} / {sorted_expected.take([i]).to_pylist()}"
    return "" if len(sorted_actual) == len(sorted_expected) else row_counts


def normalized_column_types(table: pa.Table) -> dict[str, str]:
    """Return column types without the widths, nested field names and nullability that vary between Spark and DuckDB."""
    return {
        field.name: re.sub(r"(?<=int)\d+|\w+: | not null|large_", "", str(field.type))
        for field in table.schema
    }


def make_df(
    spark: SparkSession, schema: Schema, rows: list[dict], **defaults: object
) -> DataFrame:
    """Create a DataFrame from partial rows, filling missing columns from ``defaults`` or with null."""
    return spark.createDataFrame(
        [tuple((defaults | row).get(name) for name in schema) for row in rows],
        to_ddl(schema),
    )


def make_genome(
    spark: SparkSession, contigs: dict[str, str], tile_size: int = 50
) -> Genome:
    tiles = [
        (name, start // tile_size, start + 1, bases[start : start + tile_size])
        for name, bases in contigs.items()
        for start in range(0, len(bases), tile_size)
    ]
    return Genome(spark.createDataFrame(tiles, to_ddl(GENOME_TILES_SCHEMA)), tile_size)


def values(rows: DataFrame, *columns: str) -> list:
    """Collect and sort rows, nulls first. Return scalars if exactly one column is requested, otherwise tuples."""
    collected = [
        tuple(row) for row in rows.select(*(columns or rows.columns)).collect()
    ]
    collected.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in collected] if len(columns) == 1 else collected


def read_text_lines(path: Path) -> list[str]:
    return (
        (
            gzip.decompress(path.read_bytes())
            if path.suffix == ".gz"
            else path.read_bytes()
        )
        .decode()
        .splitlines()
    )


def current_version_dir(spark: SparkSession, root: Path) -> Path:
    return Path(VersionedFolder(spark, str(root)).current().path)


def read_vcf_parts(vcf_dir: Path) -> tuple[list[str], list[list[str]]]:
    """Return the header shared by all VCF part files and the fields of each record, in file name order."""
    parts = [read_text_lines(part) for part in sorted(vcf_dir.glob("part-*.vcf.gz"))]
    (header,) = {
        tuple(line for line in lines if line.startswith("#")) for lines in parts
    }
    assert all(tuple(lines[: len(header)]) == header for lines in parts)
    return list(header), [
        line.split("\t") for lines in parts for line in lines[len(header) :]
    ]
