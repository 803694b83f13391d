"""Scalability tests: pushdown, avoiding nested loop joins, skew handling and exactness of partitioned algorithms."""

import random
import re
import statistics
from types import SimpleNamespace

import pytest

from tests.support import data_dir, make_df, read_text_lines, values
from varloom import frames
from varloom.errors import ConfigurationError, OutputCheckError
from varloom.frames import (
    with_columns,
    empty,
    materialize,
    single_row_df,
    union_by_name,
    aggregate_by,
)
from varloom.operators import call_sets, combine, depth, intervals, ranking, reads
from varloom.operators.joins import LookupTable, skew_join
from varloom.operators.rare import annotate_rare_variants, find_rare_variants
from varloom.operators.summary import variant_summary
from varloom.plans import intake
from varloom.plans.annotation import AnnotationStore
from varloom.plans.variant_store import LatestCallStore
from varloom.queries.catalogue import QUERIES
from varloom.schemas import ALIGNMENTS_SCHEMA, GENOTYPES_SCHEMA, GVCF_RECORDS_SCHEMA
from varloom.session import apply_defaults
from varloom.sinks.tables import Table, publish
from varloom.sinks.text_files import write_files
from varloom.sources.tables import InputTables
from varloom.storage import new_scratch_path


@pytest.fixture
def cluster(spark):
    """Return a session with auto-broadcast disabled and AQE thresholds low enough to split small partitions."""
    session = apply_defaults(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    size_keys = [
        "skewJoin.skewedPartitionThresholdInBytes",
        "coalescePartitions.minPartitionSize",
    ]
    for key in [*size_keys, "advisoryPartitionSizeInBytes"]:
        session.conf.set(f"spark.sql.adaptive.{key}", "4k")
    return session


@pytest.fixture
def outgrown(spark, monkeypatch):
    """Return a session with too few shuffle partitions for the test tables, given a target of 100 rows per task."""
    session = apply_defaults(spark.newSession())
    session.conf.set("spark.sql.shuffle.partitions", "1")
    monkeypatch.setattr(frames, "ROWS_PER_TASK", 100)
    return session


def explain_plan(df, capsys):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def make_tiled_reads(session, n_reads):
    """Create 100-base reads for one sample, each overlapping the next by 50 bases."""
    starts = session.range(n_reads).selectExpr("1 + 50 * id AS pos")
    return union_by_name(
        empty(session, ALIGNMENTS_SCHEMA),
        with_columns(starts, sample_id="'a'", chr="'chr1'", flag="0", cigar="'100M'"),
    )


def assert_step_aggregation_tasks(n_tasks, plan):
    """Assert that per-position aggregation uses memory only after ``n_tasks``-way shuffles, never in the scan stage."""
    shuffles = list(
        re.finditer(r"Exchange hashpartitioning\(.*\bbin#.*, (\d+)\)", plan)
    )
    assert {int(shuffle[1]) for shuffle in shuffles} == {n_tasks}
    assert not re.search("Aggregate.*step_pos", plan[shuffles[-1].end() :])


def test_summary_pushes_down_filters_and_prunes_columns(cluster, capsys):
    scan = explain_plan(
        variant_summary(InputTables(cluster, data_dir("sf0.001"))["genotypes"]), capsys
    ).split("FileScan")[1]
    assert "EqualTo(filter,PASS)" in scan and "GreaterThanOrEqual(lad,20)" in scan
    assert "ad:array" not in scan and "imported_at" not in scan


@pytest.mark.parametrize(
    "name",
    [
        "joint_site_calls",
        "predict_consequences",
        "exon_coverage",
        "confident_calls",
        "depth_runs",
    ],
)
def test_range_queries_avoid_nested_loop_joins_single_partitions_and_python_udfs(
    cluster, capsys, name
):
    plan = explain_plan(QUERIES[name](cluster, data_dir("sf0.001")), capsys)
    assert not re.search("Cartesian|NestedLoop|SinglePartition|Python", plan)


def test_annotate_rare_variants_scans_each_input_once(cluster, capsys):
    tables = InputTables(cluster, data_dir("sf0.001"))
    rare = find_rare_variants(
        variant_summary(tables["genotypes"]), tables["population_freqs"]
    )
    plan = explain_plan(annotate_rare_variants(rare, tables["annotations"]), capsys)
    assert (plan.count("FileScan"), plan.count("Exchange")) == (3, 4)


def test_read_stats_and_coverage_each_scan_alignments_once(cluster, capsys):
    alignments = InputTables(cluster, data_dir("sf0.001"))["alignments"]
    read_stats = reads.compute_read_stats(alignments)
    coverage = depth.mean_coverage(alignments, samples=materialize(read_stats))
    assert [
        explain_plan(df, capsys).count("alignments.parquet")
        for df in (read_stats, coverage)
    ] == [1, 1]


def test_depth_runs_parallelism_scales_with_read_count(outgrown, capsys, monkeypatch):
    materialized_dfs = []
    monkeypatch.setattr(
        intervals,
        "materialize",
        lambda df: materialized_dfs.append(df) or materialize(df),
    )
    n_tasks = 2 * outgrown.sparkContext.defaultParallelism
    runs = depth.depth_runs(make_tiled_reads(outgrown, 100 * n_tasks), width=512)
    end = 5000 * n_tasks
    assert values(runs, "start_pos", "end_pos", "depth") == [
        (1, 50, 1),
        (51, end, 2),
        (end + 1, end + 50, 1),
    ]
    assert_step_aggregation_tasks(n_tasks, explain_plan(materialized_dfs[0], capsys))


def test_mean_coverage_parallelism_scales_with_aligned_block_count(outgrown, capsys):
    n_reads = 2 * outgrown.sparkContext.defaultParallelism
    long_reads = with_columns(
        make_tiled_reads(outgrown, n_reads), pos="1L", cigar="repeat('9M1D', 100)"
    )
    coverage = depth.mean_coverage(long_reads)
    assert_step_aggregation_tasks(n_reads, explain_plan(coverage, capsys))
    assert values(coverage) == [("a", 900 * n_reads, 900, n_reads, n_reads)]


def test_sample_qc_parallelism_scales_with_read_count(
    outgrown, capsys, monkeypatch, tmp_path
):
    published_dfs = {}
    monkeypatch.setattr(
        intake,
        "publish",
        lambda df, root: publish(published_dfs.setdefault(root, df), root),
    )
    n_tasks = 2 * outgrown.sparkContext.defaultParallelism
    qc_results = intake.sample_qc(
        make_tiled_reads(outgrown, 100 * n_tasks),
        empty(outgrown, GVCF_RECORDS_SCHEMA),
        str(tmp_path),
    )
    assert values(qc_results, "mean_coverage") == [
        pytest.approx(10_000 * n_tasks / (5000 * n_tasks + 50))
    ]
    assert_step_aggregation_tasks(
        n_tasks, explain_plan(published_dfs[f"{tmp_path}/coverage"], capsys)
    )


def test_long_reference_block_is_replicated_only_to_bins_with_variant_sites(
    spark, monkeypatch
):
    captured_dfs = []
    original_fn = combine._owned_stretches
    monkeypatch.setattr(
        combine,
        "_owned_stretches",
        lambda *args: captured_dfs.append(original_fn(*args)) or captured_dfs[-1],
    )
    covered_positions = [10, 2**20 - 1, 2**20, 30_000_000]
    ref_block = {
        "sample_id": "a",
        "pos": 10,
        "end_pos": 30_000_000,
        "alts": ["<NON_REF>"],
    }
    snps = [
        {"sample_id": "b", "pos": pos, "end_pos": pos, "alts": ["T"]}
        for pos in (9, *covered_positions, 30_100_000)
    ]
    records = make_df(
        spark, GVCF_RECORDS_SCHEMA, [ref_block, *snps], cohort="c", chr="chr1", ref="A"
    )
    ref_only_cohort = with_columns(records.where("sample_id = 'a'"), cohort="'d'")
    combined = combine.combine_gvcfs(union_by_name(records, records, ref_only_cohort))
    assert sorted(values(combined.where("sample_id = 'a'"), "pos")) == covered_positions
    assert captured_dfs[0].where("sample_id = 'a'").count() == len(covered_positions)


def test_pivot_calls_falls_back_from_codegen_only_for_missing_calls(cluster, capsys):
    samples = cluster.createDataFrame(
        [("c", name) for name in "abcde"], "cohort string, sample_id string"
    )
    call_exprs = {
        "chr": "'chr1'",
        "pos": "5L",
        "gt": "'0/1'",
        "ad": "array(3, 4)",
        "dp": "ascii(sample_id)",
        "gq": "9",
    }
    calls = with_columns(samples.where("sample_id IN ('b', 'd')"), **call_exprs)
    lines = call_sets.pivot_calls(calls, call_sets.collect_cohort_samples(samples))
    assert re.findall(r"transform\((\w+)", explain_plan(lines, capsys)) == [
        "array_except"
    ]
    assert values(lines, "cells") == ["./.\t0/1:3,4:98:9\t./.\t0/1:3,4:100:9\t./."]


def test_annotation_lookup_prunes_partitions_and_pushes_down_position_range(
    cluster, capsys, tmp_path
):
    store = AnnotationStore(cluster, str(tmp_path))
    store.load(InputTables(cluster, data_dir("sf0.001"))["annotations"])
    positions = cluster.createDataFrame(
        [("chr2", 70), ("chr2", 90)], "chrom string, pos long"
    )
    scan = explain_plan(store.at_positions(positions), capsys).split("FileScan")[1]
    assert re.search(r"PartitionFilters: \[[^\]]*chr2", scan)
    assert "GreaterThanOrEqual(pos,70)" in scan and "LessThanOrEqual(pos,90)" in scan


def test_partition_pruning_handles_many_requested_partitions(cluster, capsys, tmp_path):
    table = Table(
        cluster,
        str(tmp_path),
        {"pos": "bigint", "batch": "int", "chr": "string"},
        ["batch", "chr"],
    )
    df = cluster.range(1500).selectExpr(
        "id AS pos", "id AS batch", "IF(id = 1, '', 'chr1') AS chr"
    )
    table.replace(df.where("pos < 3"))
    pruned_df = table.read_partitions_of(df.where("pos > 0"))
    plan = explain_plan(pruned_df, capsys)
    assert "Exchange" not in plan and "PartitionFilters: [concat_ws" in plan
    assert values(pruned_df, "pos") == [1, 2]


def test_variant_store_upsert_parallelism_scales_with_merge_size(outgrown, tmp_path):
    calls = with_columns(
        outgrown.range(1200).toDF("pos"),
        chr="'chr1'",
        ref="'A'",
        alt="'T'",
        sample_id="'a'",
    )
    store = LatestCallStore(outgrown, str(tmp_path))
    for batch_filter in ("pos > 0", "pos = 0"):
        store.upsert(
            union_by_name(empty(outgrown, GENOTYPES_SCHEMA), calls.where(batch_filter))
        )
    rows_per_file = values(
        aggregate_by(
            with_columns(store.table.read(), file="input_file_name()"),
            ["file"],
            n="count(*)",
        ),
        "n",
    )
    assert (
        sum(rows_per_file) == 1200
        and len(rows_per_file) >= 12
        and max(rows_per_file) < 200
    )


def test_skewed_keys_are_split_on_either_join_side(cluster, capsys):
    ids = cluster.range(60_000, numPartitions=8)
    skewed = ids.selectExpr(
        "IF(id % 20 = 0, id, 7) AS key", "sha(STRING(id)) AS payload"
    )
    key_counts = aggregate_by(
        cluster.range(1000).selectExpr("id AS key"), ["key"], n="count(*)"
    )
    joins = {
        60_000: skew_join(skewed, key_counts, ["key"], "left"),
        57_050: LookupTable(key_counts, ["key"], broadcast_limit=100).attach(
            skewed, "n"
        ),
        57_049: skew_join(key_counts.where("key > 0"), skewed, ["key"]),
    }
    for expected_count, joined in joins.items():
        assert len(joined.collect()) == expected_count
        plan = explain_plan(joined, capsys)
        assert "skew=true" in plan and "Broadcast" not in plan


def test_small_lookup_join_avoids_shuffle(cluster, capsys):
    lookup = LookupTable(cluster.range(5).selectExpr("id", "-id AS other"), ["id"])
    assert "Exchange hashpartitioning" not in explain_plan(
        lookup.attach(cluster.range(100), "other"), capsys
    )


def test_row_numbers_and_medians_are_exact_across_range_partitions(cluster):
    rng = random.Random(1)
    rows = [
        ("hot" if sort_key % 3 else f"g{sort_key % 4}", sort_key, rng.gauss())
        for sort_key in rng.sample(range(9000), 4001)
    ]
    df = cluster.createDataFrame(rows, "key string, place int, value double")
    groups = {
        key: sorted(row for row in rows if row[0] == key) for key, _, _ in rows[:200]
    }
    expected_rows = [
        (*row, row_number)
        for group in groups.values()
        for row_number, row in enumerate(group, start=1)
    ]
    assert values(ranking.with_row_number(df, ["key"], ["place"], "number")) == sorted(
        expected_rows
    )
    expected_medians = {
        key: statistics.median(row[2] for row in group) for key, group in groups.items()
    }
    assert (
        dict(values(ranking.compute_exact_median(df, ["key"], "value", "median")))
        == expected_medians
    )


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_interval_results_do_not_depend_on_bin_width(spark, width):
    rng = random.Random(4)
    spans = [
        (start, start + rng.choice([-1, 0, 2, 9, 25]))
        for start in rng.choices(range(-5, 300), k=40)
    ]
    covered = {pos for start, end in spans for pos in range(start, end + 1)}
    regions = spark.createDataFrame(
        [("c", *span) for span in spans], "chr string, start_pos long, end_pos long"
    )

    points = spark.range(-9, 340).selectExpr("'c' AS chr", "id AS pos")
    assert values(
        intervals.restrict_to_regions(points, regions, width), "pos"
    ) == sorted(covered)
    starts, ends = (
        sorted(pos for pos in covered if pos + step not in covered) for step in (-1, 1)
    )
    assert values(
        intervals.merge_intervals(regions, ["chr"], width), "start_pos", "end_pos"
    ) == list(zip(starts, ends))
    right_regions = regions.toDF("chr", "a", "b")
    pairs = intervals.overlap_join(
        regions, right_regions, ["chr"], ("start_pos", "end_pos"), ("a", "b"), width
    )
    assert pairs.count() == sum(
        max(left[0], right[0]) <= min(left[1], right[1])
        for left in spans
        for right in spans
    )


@pytest.mark.parametrize("part_suffix", [None, ".txt.gz"])
def test_parallel_write_of_large_file_preserves_order(cluster, tmp_path, part_suffix):
    df = cluster.range(30_000).selectExpr("'big.gz' AS file", "-id AS place")
    headers = single_row_df(
        cluster, file="explode(array('big.gz', 'empty.gz'))", header="'#top'"
    )
    assert (
        write_files(
            df, "STRING(place)", headers, str(tmp_path), ["place"], True, part_suffix
        )
        == 30_000
    )
    parts = [
        read_text_lines(path) for path in sorted(tmp_path.rglob("*")) if path.is_file()
    ]
    assert len(parts) == (9 if part_suffix else 2) and parts[-1] == ["#top"]
    assert {lines[0] for lines in parts} == {"#top"}
    assert [int(line) for lines in parts for line in lines[1:]] == list(
        range(-29_999, 1)
    )


def test_table_with_unexpected_row_count_is_not_published(spark, tmp_path):
    table = Table(spark, str(tmp_path), {"id": "bigint"})
    table.replace(spark.range(2), expected_rows=2)
    with pytest.raises(OutputCheckError):
        table.replace(spark.range(3), expected_rows=2)
    assert values(table.read(), "id") == [0, 1]


def test_scratch_path_uses_checkpoint_dir_and_requires_it_on_cluster(spark):
    assert new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    unconfigured_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ConfigurationError):
        new_scratch_path(unconfigured_session, "x")


def test_apply_defaults_preserves_explicit_settings(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    assert (
        apply_defaults(session).conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin")
        == "false"
    )
