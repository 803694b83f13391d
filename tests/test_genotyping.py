"""Tests for joint genotyping, including its statistics (checked against textbook formulas) and restart behaviour."""

import math
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import (
    current_version_dir,
    data_dir,
    diff_tables,
    make_df,
    read_vcf_parts,
    run_sql,
    values,
)
from varloom.errors import MissingInputError
from varloom.operators.combine import combine_gvcfs
from varloom.operators.likelihoods import (
    estimate_allele_frequencies,
    compute_site_quality_posterior,
)
from varloom.operators.site_features import compute_fisher_strand
from varloom.plans.joint_genotyping import ShardedGenotyping, run_joint_genotyping
from varloom.queries import genotyping as queries
from varloom.queries.sql import build_sql_query
from varloom.schemas import (
    GVCF_RECORDS_SCHEMA,
    KNOWN_VARIANTS_SCHEMA,
    SITE_CALLS_SCHEMA,
)
from varloom.sources.tables import InputTables

REF_BLOCK = {"ref": "G", "alts": ["<NON_REF>"], "dp": 30, "pl": [0, 60, 900]}
HET = {
    "ref": "A",
    "alts": ["T", "<NON_REF>"],
    "dp": 20,
    "ad": [9, 11, 0],
    "pl": [200, 0, 180, 230, 210, 440],
}


def load_informative_likelihoods(input_dir):
    sites = defaultdict(list)
    for row in run_sql(build_sql_query("combine_gvcfs"), input_dir).to_pylist():
        if row["pl"] and len(set(row["pl"])) > 1:
            genotypes = [(j, k) for k in range(len(row["ad"])) for j in range(k + 1)]
            sites[row["cohort"], row["chr"], row["pos"]].append(
                dict(zip(genotypes, row["pl"]))
            )
    return sites


def reference_em(samples, iterations):
    n_alleles = max(samples[0])[1] + 1
    frequencies = [1 / n_alleles] * n_alleles
    for _ in range(iterations):
        allele_counts = [0.0] * n_alleles
        for pl in samples:
            weights = {
                (j, k): 10 ** ((min(pl.values()) - value) / 10)
                * frequencies[j]
                * frequencies[k]
                * (1 + (j != k))
                for (j, k), value in pl.items()
            }
            total = sum(weights.values())
            for genotype, weight in weights.items():
                for allele in genotype:
                    allele_counts[allele] += weight / total
        frequencies = [count / (2 * len(samples)) for count in allele_counts]
    return [0 if frequency < 1e-9 else frequency for frequency in frequencies]


def reference_posterior(samples):
    """Compute the Phred-scaled site quality using the allele-count recursion in log space."""
    coefficients = np.zeros(1)
    for pl in samples:
        min_pls = [
            min(value for genotype, value in pl.items() if genotype.count(0) == n_ref)
            for n_ref in (2, 1, 0)
        ]
        terms = np.log([1, 2, 1]) - np.array(min_pls) * math.log(10) / 10
        shifted = [
            np.pad(coefficients + term, (n, 2 - n), constant_values=-np.inf)
            for n, term in enumerate(terms)
        ]
        coefficients = np.logaddexp.reduce(shifted)
    n = 2 * len(samples)
    priors = [0.001 / count for count in range(1, n + 1)]
    log_binomials = [
        math.lgamma(n + 1) - math.lgamma(count + 1) - math.lgamma(n - count + 1)
        for count in range(n + 1)
    ]
    log_joint = coefficients - log_binomials + np.log([1 - sum(priors), *priors])
    qual = 10 * (np.logaddexp.reduce(log_joint) - log_joint[0]) / math.log(10)
    return 0 if qual < 0.001 else qual


def assert_frequencies_match(estimates_df, sites, iterations):
    actual = defaultdict(list)
    for *site, _, n_samples, af in values(
        estimates_df, "cohort", "chr", "pos", "allele_index", "n_samples", "af"
    ):
        assert n_samples == len(sites[tuple(site)])
        actual[tuple(site)].append(af)
    assert actual == {
        site: pytest.approx(reference_em(samples, iterations), rel=1e-8)
        for site, samples in sites.items()
    }


def test_allele_frequencies_match_reference_em(spark, awkward_dir):
    assert_frequencies_match(
        queries.allele_frequency_em(spark, awkward_dir),
        load_informative_likelihoods(awkward_dir),
        25,
    )


def test_statistics_match_reference_when_sites_span_multiple_tasks(spark, awkward_dir):
    sites = load_informative_likelihoods(awkward_dir)
    combined_df = combine_gvcfs(
        InputTables(spark, awkward_dir)["gvcf_records"], width=7
    )
    assert_frequencies_match(
        estimate_allele_frequencies(combined_df, iterations=3, block_size=2), sites, 3
    )
    quals = {
        tuple(row[:3]): row.qual
        for row in compute_site_quality_posterior(combined_df, block_size=2).collect()
    }
    assert quals == pytest.approx(
        {site: reference_posterior(samples) for site, samples in sites.items()},
        rel=1e-8,
    )


def test_posterior_matches_allele_count_recursion(spark):
    sites = load_informative_likelihoods(data_dir("sf0.01"))
    quals = {
        tuple(row[:3]): row.qual
        for row in queries.site_quality_posterior(spark, data_dir("sf0.01")).collect()
    }
    assert quals == pytest.approx(
        {site: reference_posterior(samples) for site, samples in sites.items()},
        rel=1e-8,
    )


def test_posterior_is_numerically_stable_for_thousands_of_samples(spark):
    hom_ref = [0, 90, 900]
    het = [700, 0, 700]
    hom_alt = [5000, 400, 0]
    low_confidence = [0, 2, 9]
    sites = [
        [hom_ref] * 1999 + [het],
        [het] * 2000,
        [hom_alt] * 2000,
        [low_confidence] * 2000,
        [hom_ref, hom_alt, het] * 600,
    ]
    combined_df = spark.createDataFrame(
        [
            ("c", "chr1", pos, "A", ["T"], pl)
            for pos, samples in enumerate(sites)
            for pl in samples
        ],
        "cohort string, chr string, pos bigint, ref string, alts array<string>, pl array<int>",
    )
    expected = [
        reference_posterior([dict(zip([(0, 0), (0, 1), (1, 1)], pl)) for pl in samples])
        for samples in sites
    ]
    quals = [
        qual
        for _, qual in values(
            compute_site_quality_posterior(combined_df), "pos", "qual"
        )
    ]
    assert quals == pytest.approx(expected, rel=1e-8)


@settings(deadline=None, database=None)
@given(*[st.integers(0, 30) | st.integers(0, 900)] * 4)
def test_fisher_strand_matches_exact_arithmetic(a, b, c, d):
    def hypergeom_weight(x):
        return math.comb(a + b, x) * math.comb(c + d, a + c - x)

    weights = [hypergeom_weight(x) for x in range(max(0, a - d), min(a + b, a + c) + 1)]
    threshold = hypergeom_weight(a) * (10**7 + 1)
    p_value = Fraction(
        sum(weight for weight in weights if weight * 10**7 <= threshold), sum(weights)
    )
    phred = min(
        10 * (math.log10(p_value.denominator) - math.log10(p_value.numerator)), 3000
    )
    batch_scores = compute_fisher_strand(
        np.array([[0, 0, 0, 0], [a, b, c, d], [a + 1, b + 1, c + 1, d + 1]])
    )
    assert batch_scores[1] == pytest.approx(0 if phred < 0.001 else phred, abs=1e-8)


def test_fisher_strand_handles_biobank_scale_counts():
    assert compute_fisher_strand(
        np.array([[10**9] * 4, [10**9, 5, 5, 10**9]])
    ).tolist() == [0, 3000]


def test_megabase_deletion_adds_spanning_allele_to_overlapped_sites(spark):
    deletion = HET | {
        "sample_id": "a",
        "pos": 10,
        "end_pos": 10**6 + 9,
        "ref": "A" * 10**6,
        "alts": ["A", "<NON_REF>"],
    }
    snps = [
        HET | {"sample_id": "b", "pos": pos, "end_pos": pos}
        for pos in (10**6 + 9, 10**6 + 10)
    ]
    other_cohort_snp = HET | {
        "sample_id": "c",
        "cohort": "other",
        "pos": 500,
        "end_pos": 500,
    }
    combined_df = combine_gvcfs(
        make_df(
            spark,
            GVCF_RECORDS_SCHEMA,
            [deletion, *snps, other_cohort_snp],
            cohort="c",
            chr="chr1",
        )
    )
    assert values(combined_df, "pos", "sample_id", "alts", "ad") == [
        (10, "a", ["A"], [9, 11]),
        (500, "c", ["T"], [9, 11]),
        (10**6 + 9, "a", ["T", "*"], [9, 0, 11]),
        (10**6 + 9, "b", ["T", "*"], [9, 11, 0]),
        (10**6 + 10, "b", ["T"], [9, 11]),
    ]


def test_joint_vcf_has_a_column_for_every_sample(spark, tmp_path):
    rows = [
        REF_BLOCK | {"sample_id": "a", "chr": "chr10", "pos": 100, "end_pos": 200},
        HET
        | {"sample_id": "b", "chr": "chr10", "pos": 150, "end_pos": 150, "mq": 39.0},
        HET | {"sample_id": "c", "chr": "chr2", "pos": 900, "end_pos": 900},
        HET | {"sample_id": "d", "chr": "chrY", "pos": 1, "end_pos": 1},
        HET
        | {"sample_id": "z", "chr": "chr2", "pos": 1, "end_pos": 1, "cohort": "other"},
    ]
    records_df = make_df(spark, GVCF_RECORDS_SCHEMA, rows, cohort="c1")
    dbsnp_variant = {
        "resource": "dbsnp",
        "chr": "chr2",
        "pos": 900,
        "ref": "A",
        "alt": "T",
        "id": "rs1",
    }
    known_df = make_df(spark, KNOWN_VARIANTS_SCHEMA, [dbsnp_variant])
    run_joint_genotyping(
        records_df, known_df, str(tmp_path), cohort="c1", use_vqsr=False
    )

    output_dir = current_version_dir(spark, tmp_path / "vcf")
    assert [path.name for path in output_dir.iterdir() if path.is_dir()] == [
        "c1.hard_filtered"
    ]
    header, lines = read_vcf_parts(output_dir / "c1.hard_filtered")
    assert header[-1].split("\t")[9:] == ["a", "b", "c", "d"]
    assert [" ".join(line) for line in lines] == [
        "chr2 900 rs1 A T 200.0 PASS AC=1;AN=2;DP=20;QD=10.0 GT:AD:DP:GQ ./. ./. 0/1:9,11:20:99 ./.",
        "chr10 150 . A T 200.0 HARD_FILTER AC=1;AN=4;DP=50;QD=10.0;MQ=39.0 GT:AD:DP:GQ "
        "0/0:30,0:30:60 0/1:9,11:20:99 ./. ./.",
    ]
    with pytest.raises(MissingInputError, match="cohort absent"):
        run_joint_genotyping(records_df, known_df, str(tmp_path), cohort="absent")


def test_restart_processes_only_incomplete_shards(spark, awkward_dir, tmp_path):
    records_df = InputTables(spark, awkward_dir)["gvcf_records"]
    interrupted_job = ShardedGenotyping(records_df, str(tmp_path))
    assert interrupted_job.run(["chr1"]) == 3
    with pytest.raises(
        KeyboardInterrupt
    ), interrupted_job.sites.versions.publish() as uncommitted_version:
        interrupted_job.sites.read().write.parquet(
            uncommitted_version.path, partitionBy="cohort"
        )
        raise KeyboardInterrupt
    with pytest.raises(MissingInputError, match="not complete"):
        interrupted_job.gather()

    restarted_job = ShardedGenotyping(records_df, str(tmp_path))
    assert [restarted_job.run(contigs_per_job=1), restarted_job.run()] == [6, 0]
    gathered = restarted_job.gather().select(*SITE_CALLS_SCHEMA).toArrow()
    assert (
        diff_tables(gathered, run_sql(build_sql_query("joint_site_calls"), awkward_dir))
        == ""
    )


def test_restart_recomputes_shards_when_records_or_threshold_change(spark, tmp_path):
    def restart(samples_on_chr1, min_qual=30):
        rows = [{"sample_id": sample, "chr": "chr1"} for sample in samples_on_chr1]
        rows.append({"sample_id": "a", "chr": "chrX"})
        records_df = make_df(
            spark, GVCF_RECORDS_SCHEMA, rows, **HET, cohort="c", pos=7, end_pos=7
        )
        job = ShardedGenotyping(records_df, str(tmp_path), min_qual)
        return job.run(contigs_per_job=23), values(job.shard_report())

    chrx_report_row = ("c", "chrX", 23, 1, 1, 7, 7, 1, 2)
    assert restart("a") == (2, [("c", "chr1", 1, 1, 1, 7, 7, 1, 2), chrx_report_row])
    assert restart("abc") == (1, [("c", "chr1", 1, 1, 1, 7, 7, 3, 6), chrx_report_row])
    assert restart("abc", min_qual=300) == (2, [("c", "chr1", 1, 1, 1, 7, 7, 3, 6)])
