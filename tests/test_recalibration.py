"""Tests for variant recalibration scores, evaluated on held-out labels, and their sensitivity tranches."""

from collections import defaultdict

import numpy as np
import pandas as pd

from tests.support import data_dir, run_sql, values
from varloom.frames import materialize
from varloom.operators.recalibration import score_sites
from varloom.operators.site_features import FEATURE_KEYS
from varloom.operators.site_filters import apply_tranches, compute_sensitivity_tranches
from varloom.queries.filtering import recalibration_scores
from varloom.queries.genotyping import joint_genotyping_recalibrated
from varloom.queries.sql import build_sql_query


def pairwise_auc(positive_scores, negative_scores):
    return (np.array(positive_scores)[:, None] > np.array(negative_scores)).mean()


def make_sites_with_artefacts(mode, n_sites, seed):
    """Generate sites with some missing features. About 10% are artefacts, each an outlier in one feature."""
    rng = np.random.default_rng(seed)
    features = rng.normal([20, 59, 0, 0, 3, 0.7], [4, 1, 1, 1, 1, 0.2], (n_sites, 6))
    is_artefact = rng.random(n_sites) < 0.1
    shifts = np.diag([-18, 0, -9, -8, 70, 3])[rng.choice([0, 2, 3, 4, 5], n_sites)]
    features = np.where(
        rng.random((n_sites, 6)) < 0.02,
        np.nan,
        features + shifts * is_artefact[:, None],
    )
    is_training = ~is_artefact & (rng.random(n_sites) < 0.4)
    labels = {
        "mode": mode,
        "is_artefact": is_artefact,
        "training": is_training,
        "prior": 2.0,
    }
    return pd.DataFrame(features, columns=list(FEATURE_KEYS)).assign(**labels)


def test_scores_separate_held_out_sites_and_do_not_depend_on_partitioning(spark):
    extremes = pd.DataFrame(
        [dict.fromkeys(FEATURE_KEYS, value) for value in (np.nan, 1e300, -np.inf)]
    )
    extremes = extremes.assign(mode="SNP", is_artefact=True, training=False, prior=2.0)
    sites_pdf = pd.concat(
        [
            make_sites_with_artefacts("SNP", 4000, 1),
            extremes,
            make_sites_with_artefacts("INDEL", 40, 2),
        ],
        ignore_index=True,
    )
    sites = spark.createDataFrame(sites_pdf.reset_index())

    scored, scored_repartitioned = (
        score_sites(materialize(sites.repartition(n)), ["mode"])
        .toPandas()
        .sort_values("index")
        for n in (1, 7)
    )
    np.testing.assert_array_equal(scored.vqslod, scored_repartitioned.vqslod)
    snps = scored[scored["mode"] == "SNP"]
    assert np.isfinite(snps.vqslod).all()
    assert (
        pairwise_auc(
            snps.vqslod[~snps.is_artefact & ~snps.training],
            snps.vqslod[snps.is_artefact],
        )
        > 0.97
    )
    indels_below_training_minimum = scored[scored["mode"] == "INDEL"]
    assert (
        indels_below_training_minimum.training.sum() < 20
        and indels_below_training_minimum.vqslod.isna().all()
    )


def test_sites_with_all_null_features_get_same_finite_score(spark):
    sites = spark.range(30).selectExpr(
        "'SNP' AS mode",
        "true AS training",
        "12D AS prior",
        *(f"DOUBLE(NULL) AS {name}" for name in FEATURE_KEYS),
    )
    (score,) = set(values(score_sites(sites, ["mode"]), "vqslod"))
    assert np.isfinite(score)


def test_sites_passing_hard_filters_score_higher(spark):
    input_dir = data_dir("sf0.01")
    hard_filter_results = run_sql(
        build_sql_query("hard_filter_sites"), input_dir
    ).to_pandas()
    scored = (
        recalibration_scores(spark, input_dir)
        .toPandas()
        .merge(hard_filter_results, on=["path", "line_no"])
    )
    assert len(scored) == len(
        run_sql(build_sql_query("label_training_sites"), input_dir)
    )
    for _, sites in scored.groupby("mode"):
        assert (
            pairwise_auc(sites.vqslod[~sites.failed], sites.vqslod[sites.failed]) > 0.9
        )


def test_recalibration_keeps_99_percent_of_truth_sites_and_hard_filters_small_cohorts(
    spark,
):
    input_dir = data_dir("sf0.01")
    hard_filters = run_sql(
        build_sql_query("joint_genotyping_hard_filter"), input_dir
    ).to_pylist()
    hard_filters = {
        (row["cohort"], row["chr"], row["pos"]): row["filter"] for row in hard_filters
    }
    cohort_sizes = run_sql(
        "SELECT cohort, count(DISTINCT sample_id) AS n FROM gvcf_records GROUP BY 1",
        input_dir,
    ).to_pylist()
    large_cohorts = {row["cohort"] for row in cohort_sizes if row["n"] >= 30}
    groups = defaultdict(list)
    for row in joint_genotyping_recalibrated(spark, input_dir).collect():
        groups[row.cohort, row.mode].append(row)
    assert sum(map(len, groups.values())) == len(hard_filters)

    n_recalibrated = 0
    for (cohort, mode), sites in groups.items():
        if sites[0].vqslod is None:
            assert all(
                site.vqslod is None and site.filter == hard_filters[site[:3]]
                for site in sites
            )
            continue
        n_recalibrated += 1
        assert cohort in large_cohorts
        truth_scores = sorted(
            (site.vqslod for site in sites if site.truth), reverse=True
        )
        cutoff = truth_scores[-(-99 * len(truth_scores) // 100) - 1]
        assert all(
            site.filter.startswith(
                "PASS" if site.vqslod >= cutoff else f"VQSRTranche{mode}"
            )
            for site in sites
        )
        pass_scores, fail_scores = (
            [site.vqslod for site in sites if hard_filters[site[:3]] == label]
            for label in ("PASS", "HARD_FILTER")
        )
        assert pairwise_auc(pass_scores, fail_scores) > 0.85
    assert n_recalibrated


def test_tranche_cutoffs_and_labels(spark):
    sites = spark.range(1001).selectExpr(
        "'SNP' AS mode",
        "DOUBLE(id) AS score",
        "id > 0 AS truth",
        "false AS known",
        "IF(id = 500, 'LowQual', NULL) AS filter",
    )
    tranches = materialize(compute_sensitivity_tranches(sites, "score", ["mode"]))
    assert dict(values(tranches, "level", "min_score")) == {
        "90.00": 101,
        "99.00": 11,
        "99.90": 2,
        "100.00": 1,
    }
    assert dict(
        values(
            apply_tranches(sites, tranches, "score", ["mode"]).groupBy("filter").count()
        )
    ) == {
        "PASS": 989,
        "LowQual": 1,
        "VQSRTrancheSNP99.00to99.90": 9,
        "VQSRTrancheSNP99.90to100.00": 1,
        "VQSRTrancheSNP99.90to100.00+": 1,
    }
