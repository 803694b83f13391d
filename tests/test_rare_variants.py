"""Tests for the variant store, its derived tables and recovery from interrupted runs."""

import shutil
from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.awkward_tables import write_table
from tests.support import (
    current_version_dir,
    data_dir,
    diff_tables,
    make_df,
    run_sql,
    values,
)
from varloom.errors import InvalidInputError
from varloom.frames import with_columns
from varloom.functions.impact import impact_class
from varloom.operators.rare import find_rare_variants
from varloom.operators.summary import variant_summary
from varloom.plans.rare_variants import RareVariantTables
from varloom.plans.variant_store import LatestCallStore, IncrementalSummary
from varloom.queries.cohort import approx_variant_counts
from varloom.queries.sql import build_sql_query
from varloom.schemas import (
    CLINICAL_VARIANTS_SCHEMA,
    GENOTYPES_SCHEMA,
    POPULATION_FREQS_SCHEMA,
    SAMPLES_SCHEMA,
)
from varloom.sinks.tables import Table
from varloom.sources.tables import InputTables

SITE = {"chr": "chr22", "pos": 34567, "ref": "A", "alt": "T"}


def calls(spark, rows):
    return make_df(
        spark,
        GENOTYPES_SCHEMA,
        rows,
        **SITE,
        filter="PASS",
        sample_id="a",
        gt="0/1",
        lad=40,
    )


def test_summary_of_two_carriers_among_788_samples(spark):
    rows = [{"sample_id": f"s{i}", "gt": "0/1" if i < 2 else "0/0"} for i in range(788)]
    summary = variant_summary(calls(spark, rows)).first()
    assert (summary.variant_id, summary.total_samples, summary.allele_count) == (
        "chr22-34567-A-T",
        788,
        2,
    )
    assert round(summary.cohort_af, 5) == 0.00127


def test_find_rare_variants_flags_only_unmatched_as_novel_and_excludes_common(spark):
    summary = variant_summary(calls(spark, [{"pos": pos} for pos in range(1, 6)]))
    freq_rows = [
        {"pos": pos, "af_joint": af}
        for pos, af in [(2, None), (3, 0.0099), (4, 0.01), (5, 0.5), (5, 0.0)]
    ]
    rare = find_rare_variants(
        summary, make_df(spark, POPULATION_FREQS_SCHEMA, freq_rows, **SITE)
    )
    expected = [(1, 0, True), (2, 0, False), (3, 0.0099, False), (5, 0, False)]
    assert values(rare, "pos", "gnomad_af_joint", "is_novel") == expected


def test_impact_classes(spark):
    expected = {
        "splice_donor_region_variant&intron_variant": "high_impact",
        "missense_variant&splice_region_variant": "moderate_impact",
        "intron_variant": "low_impact",
        "stop_lost": "modifier",
        "MISSENSE_VARIANT": "modifier",
        None: "modifier",
    }
    terms = spark.createDataFrame([(term,) for term in expected], "consequence string")
    assert (
        dict(values(with_columns(terms, impact=impact_class("consequence"))))
        == expected
    )


def test_estimated_counts_are_within_five_percent(spark):
    exact = run_sql(
        f"""SELECT coalesce(population, 'all') AS population, count(*) AS n_calls,
                   count(DISTINCT (chr, pos, ref, alt)) AS variants, count(DISTINCT sample_id) AS samples
            FROM (SELECT * REPLACE (coalesce(population, 'unknown') AS population)
                  FROM ({build_sql_query("reliable_calls")}) LEFT JOIN samples USING (sample_id) WHERE copies > 0)
            GROUP BY ROLLUP (population)""",
        data_dir("sf0.1"),
    ).to_pylist()
    estimates = {
        row.population: row
        for row in approx_variant_counts(spark, data_dir("sf0.1")).collect()
    }
    assert len(estimates) == len(exact)
    for row in exact:
        estimate = estimates[row["population"]]
        assert estimate.n_calls == row["n_calls"]
        assert estimate[-2:] == pytest.approx(
            (row["variants"], row["samples"]), rel=0.05, abs=2
        )


def test_upsert_is_order_independent_and_idempotent(spark, awkward_dir, tmp_path):
    genotypes = InputTables(spark, awkward_dir)["genotypes"]
    store = LatestCallStore(spark, str(tmp_path))
    is_late = "month(imported_at) > 6"
    for batch_filter in (
        is_late,
        f"NOT {is_late} AND chr = 'chr2'",
        "false",
        f"NOT {is_late}",
    ):
        store.upsert(genotypes.where(batch_filter))
    expected = run_sql(build_sql_query("variant_store_upsert"), awkward_dir)
    assert (
        diff_tables(
            store.table.read().select(*expected.column_names).toArrow(), expected
        )
        == ""
    )


def test_upsert_rewrites_only_partitions_of_reimported_samples(
    spark, awkward_dir, tmp_path
):
    def list_partition_dirs():
        return sorted(
            {str(path.parent.relative_to(tmp_path)) for path in tmp_path.rglob("chr=*")}
        )

    genotypes = InputTables(spark, awkward_dir)["genotypes"]
    store = LatestCallStore(spark, str(tmp_path))
    store.upsert(genotypes.where("sample_id <> 's1'"))
    store.upsert(genotypes.where("sample_id = 's1' AND import_id = 1"))
    assert list_partition_dirs() == [
        "version=000001/sample_group=0",
        "version=000002/sample_group=1",
    ]
    store.upsert(genotypes.where("sample_id = 's1' AND import_id = 2"))
    assert list_partition_dirs() == [
        "version=000001/sample_group=0",
        "version=000003/sample_group=1",
    ]
    expected = run_sql(build_sql_query("variant_store_upsert"), awkward_dir)
    for stored_df in (store.table.read(), spark.read.parquet(str(tmp_path))):
        assert (
            diff_tables(stored_df.select(*expected.column_names).toArrow(), expected)
            == ""
        )
    with pytest.raises(InvalidInputError, match="partitioned by"):
        Table(spark, str(tmp_path), GENOTYPES_SCHEMA, ["chr"]).replace_partitions(
            genotypes
        )


def test_interrupted_or_replayed_load_is_applied_exactly_once(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    genotypes = InputTables(spark, awkward_dir)["genotypes"]
    summary = IncrementalSummary(spark, str(tmp_path))
    summary.apply(genotypes.where("false"), "nothing")
    summary.apply(genotypes.where("import_id = 1"), "first")
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Table, "replace_partitions", raise_interrupt)
        summary.apply(genotypes.where("import_id = 2"), "second")
    for load_id, import_id in (("second", 2), ("second", 2), ("first", 1)):
        summary.apply(genotypes.where(f"import_id = {import_id}"), load_id)
    assert (
        diff_tables(
            summary.read().toArrow(),
            run_sql(build_sql_query("variant_summary"), awkward_dir),
        )
        == ""
    )


def test_refresh_rebuilds_only_stale_tables(spark, awkward_dir, tmp_path):
    inputs = InputTables(spark, str(shutil.copytree(awkward_dir, tmp_path / "inputs")))

    def refresh_and_get_versions(**thresholds):
        tables = RareVariantTables(spark, str(tmp_path / "out"), **thresholds)
        tables.refresh(inputs)
        return [
            int(table.versions.current().name[-1])
            for table in (tables.summary, tables.rare, tables.annotated)
        ]

    partial_write_dir = (
        tmp_path / "out/rare_variant_summary_table/version=000001/chr=chr1"
    )
    partial_write_dir.mkdir(parents=True)
    (partial_write_dir / "part-0.parquet").write_text(
        "made-up debris of a stopped write"
    )
    assert refresh_and_get_versions() == [1, 2, 1]
    assert refresh_and_get_versions() == [1, 2, 1]
    assert refresh_and_get_versions(max_af=0.5) == [1, 3, 2]
    write_table(tmp_path / "inputs", "annotations", [])
    assert refresh_and_get_versions(max_af=0.5) == [1, 3, 3]

    for file in current_version_dir(spark, tmp_path / "out/variant_summary_table").glob(
        "chr=chr1/*.parquet"
    ):
        positions = pq.ParquetFile(file).read()["pos"].to_pylist()
        assert positions == sorted(positions)


def test_export_is_fully_overwritten_and_unchanged_by_failed_load(spark, tmp_path):
    tables = RareVariantTables(spark, str(tmp_path))
    variants = make_df(
        spark,
        CLINICAL_VARIANTS_SCHEMA,
        [{"gene_symbol": gene} for gene in ("B", None, "A")],
        **SITE,
    )
    genotypes = calls(
        spark,
        [
            {},
            {"gt": "1|1"},
            {"sample_id": "unregistered"},
            {"sample_id": "b", "gt": "./1"},
        ],
    )

    def make_samples(day):
        return make_df(
            spark,
            SAMPLES_SCHEMA,
            [{"sample_id": "a", "patient_id": "p", "call_date": date(2024, 1, day)}],
        )

    tables.build_export(genotypes, make_samples(1), variants)
    tables.build_export(genotypes, make_samples(8), variants)
    with pytest.raises(Exception, match="lost"):
        tables.build_export(
            genotypes,
            with_columns(make_samples(15), patient_id="STRING(raise_error('lost'))"),
            variants,
        )
    assert values(
        tables.export.read().groupBy("call_date", "sample_id", "zygosity").count()
    ) == [
        (None, "unregistered", "het", 3),
        (date(2024, 1, 8), "a", "hom", 3),
    ]
    assert (
        values(spark.read.parquet(tables.export.root), "call_date")
        == [None] * 3 + [date(2024, 1, 8)] * 3
    )


def test_version_from_previous_run_is_hidden_but_not_deleted(spark, tmp_path):
    Table(spark, str(tmp_path / "first"), {"id": "bigint"}).replace(spark.range(2))
    table = Table(
        spark,
        str(shutil.copytree(tmp_path / "first", tmp_path / "found")),
        {"id": "bigint"},
    )
    for start in (10, 20):
        table.replace(spark.range(start, start + 1))
    assert values(spark.read.parquet(table.root), "id") == [20]
    (superseded_path,) = table.versions.superseded()
    assert values(spark.read.parquet(superseded_path), "id") == [0, 1]
