"""Tests for haplotype-aware comparison, checked against a brute-force search over all subsets of calls."""

import itertools
import random
import time

from tests.support import data_dir, make_df, make_genome, run_sql, values
from varloom.frames import materialize
from varloom.operators.benchmark import extract_carried_alleles, compare_callsets
from varloom.operators.haplotypes import match_equivalent_calls, match_haplotypes
from varloom.queries.benchmarking import haplotype_aware_benchmark
from varloom.queries.sql import build_sql_query
from varloom.schemas import BENCHMARK_CALLS_SCHEMA


def build_haplotype(genome, calls):
    """Apply single-base variant calls to the genome and return the haplotype, or None if they overlap."""
    haplotype, prev_end = "", 0
    edits = [
        (call["pos"] + anchor, call["pos"] + len(call["ref"]), call["alt"][anchor:])
        for call in calls
        for anchor in [int(call["ref"][0] == call["alt"][0])]
    ]
    for start, end, bases in sorted(edits):
        if start < prev_end:
            return None
        haplotype = haplotype + genome[prev_end:start] + bases
        prev_end = end
    return haplotype + genome[prev_end:]


def enumerate_diplotypes(genome, calls, copies_key):
    """Map each diplotype that a subset of the query or truth calls can produce to the size of the largest such subset."""
    callset = [call for call in calls if call[copies_key]]
    max_calls = {}
    for phasing in itertools.product(
        *(
            [(), (0, 1)] if call[copies_key] == 2 else [(), (0,), (1,)]
            for call in callset
        )
    ):
        haplotypes = [
            build_haplotype(
                genome,
                [call for call, assigned in zip(callset, phasing) if hap in assigned],
            )
            for hap in (0, 1)
        ]
        if None not in haplotypes:
            diplotype = tuple(sorted(haplotypes))
            max_calls[diplotype] = max(
                max_calls.get(diplotype, 0), sum(map(bool, phasing))
            )
    return max_calls


def test_search_finds_as_many_matches_as_brute_force():
    rng = random.Random(2)
    n_with_matches = 0
    for _ in range(400):
        genome = "".join(rng.choices("AAAC", k=8))
        calls = []
        for copies_key, pos in zip(
            ["query_copies", "truth_copies"] * 3, rng.choices(range(6), k=6)
        ):
            base = genome[pos]
            alt_base = "C" if base == "A" else "A"
            ref, alt = rng.choice(
                [(base, alt_base), (base, base + "A"), (genome[pos : pos + 2], base)]
            )
            copies = {
                "query_copies": 0,
                "truth_copies": 0,
                copies_key: rng.choice([1, 1, 2]),
            }
            calls.append({"pos": pos, "ref": ref, "alt": alt} | copies)
        query, truth = enumerate_diplotypes(
            genome, calls, "query_copies"
        ), enumerate_diplotypes(genome, calls, "truth_copies")
        max_matches = max(
            query[diplotype] + truth[diplotype]
            for diplotype in query.keys() & truth.keys()
        )
        assert len(match_haplotypes(calls, 0, genome)) == max_matches
        n_with_matches += max_matches > 0
    assert n_with_matches > 100


def test_matches_decomposed_mnps_but_not_nearby_false_positives(spark):
    rows = [
        ("truth", 3, "GT", "AA", "0|1"),
        ("x", 3, "G", "A", "0/1"),
        ("x", 4, "T", "A", "0/1"),
        ("x", 6, "C", "T", "0/1"),
        ("truth", 83, "GT", "AA", "1|1"),
        ("x", 83, "G", "A", "1/1"),
        ("x", 84, "T", "A", "0/1"),
        ("truth", 90, "C", "<DEL>", "0/1"),
        ("x", 90, "C", "<DEL>", "1|0"),
    ]
    records = [dict(zip(["caller", "pos", "ref", "alt", "gt"], row)) for row in rows]
    calls_df = make_df(spark, BENCHMARK_CALLS_SCHEMA, records, sample_id="s", chr="c")
    genome = make_genome(spark, {"c": "ACGT" * 25})
    result_df = match_equivalent_calls(
        materialize(
            compare_callsets(calls_df, extract_carried_alleles(calls_df, genome))
        ),
        genome,
    )
    assert values(
        result_df.where("query_matched OR truth_matched"),
        "pos",
        "alt",
        "query_matched",
        "truth_matched",
    ) == [
        (3, "A", True, False),
        (3, "AA", False, True),
        (4, "A", True, False),
        (90, "<DEL>", True, True),
    ]


def test_search_is_fast_with_forty_false_positives_inside_missed_deletion():
    genome = "".join(random.Random(0).choices("ACG", k=130))
    deletion = {
        "pos": 10,
        "ref": genome[10:110],
        "alt": genome[10],
        "query_copies": 0,
        "truth_copies": 1,
    }
    false_het = {"alt": "T", "query_copies": 1, "truth_copies": 0}
    snps = [false_het | {"pos": pos, "ref": genome[pos]} for pos in range(15, 95, 2)]
    start_time = time.process_time()
    assert match_haplotypes([deletion, *snps], 0, genome) == []
    assert time.process_time() - start_time < 1


def test_matches_calls_at_both_ends_of_long_repeat(spark):
    rows = [("truth", 54, "A", "C"), ("x", 4, "TA", "T"), ("x", 54, "A", "AC")]
    records = [dict(zip(["caller", "pos", "ref", "alt"], row)) for row in rows]
    calls_df = make_df(
        spark, BENCHMARK_CALLS_SCHEMA, records, sample_id="s", chr="c", gt="0/1"
    )
    genome = make_genome(spark, {"c": "GCGT" + "A" * 50 + "GTGC"})
    result_df = match_equivalent_calls(
        materialize(
            compare_callsets(calls_df, extract_carried_alleles(calls_df, genome))
        ),
        genome,
    )
    assert result_df.where("query_matched OR truth_matched").count() == 3


def test_haplotype_matching_only_reclassifies_fp_and_fn_as_tp(spark):
    baseline_metrics = run_sql(
        build_sql_query("caller_benchmark"), data_dir("sf0.01")
    ).to_pylist()
    haplotype_metrics = {
        row[:2]: row
        for row in haplotype_aware_benchmark(spark, data_dir("sf0.01")).collect()
    }
    assert len(haplotype_metrics) == len(baseline_metrics)
    for before in baseline_metrics:
        after = haplotype_metrics[before["caller"], before["variant_type"]]
        assert (after.query_tp, after.fp) == (
            before["tp"] + after.query_rescued,
            before["fp"] - after.query_rescued,
        )
        assert (after.truth_tp, after.fn) == (
            before["tp"] + after.truth_rescued,
            before["fn"] - after.truth_rescued,
        )
    assert any(row.truth_rescued for row in haplotype_metrics.values())
