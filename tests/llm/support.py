"""Small test corpora and helpers. All text is synthetic."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import data_dir

_SYLLABLES = "ka lo mi ten ra su vel no di ap or ex ü ñe".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate random pseudo-words. Texts from different seeds have no long substring in common."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\n\x0b\x0c\r"),
    (904, "One"),
    (905, "ÉCOLE École 学校 \x00 🙂"),
    (906, generate_text(906, 30)),
    (906, generate_text(906, 30)),
    (None, generate_text(907, 30)),
    (None, None),
    (-(2**62), generate_text(908, 60_000)),
]


def make_documents_df(
    spark: SparkSession, rows: list[tuple], *extra_columns: str
) -> DataFrame:
    """Create a ``doc_id, text`` DataFrame coalesced to three partitions. Each extra column is filled with its name."""
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)
    return docs.selectExpr("*", *(f"'{name}' AS `{name}`" for name in extra_columns))


def read_input_rows(scale: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(
        f"{data_dir(scale)}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*(table[name].to_pylist() for name in columns)))


def sort_rows(rows: list[tuple]) -> list[tuple]:
    """Sort rows with nulls first, matching the order of ``tests.support.values``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_corpus_sql(sql: str, **tables: pa.Table) -> pa.Table:
    with duckdb.connect() as connection:
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()
