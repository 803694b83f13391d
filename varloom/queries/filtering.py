"""Queries for annotating, scoring and filtering the sites in existing cohort VCFs."""

from pyspark.sql import DataFrame, SparkSession

from varloom.frames import materialize
from varloom.operators import known_sites, site_filters
from varloom.operators.site_features import FEATURE_KEYS, parse_info_features
from varloom.plans.joint_genotyping import recalibrate
from varloom.queries.laboratory import QueryContext
from varloom.schemas import LINE_KEY

_LABEL_COLUMNS = ["mode", *known_sites.ROLES, "prior"]


def _load_labelled_sites(ctx: QueryContext) -> DataFrame:
    records = ctx.joint_vcfs().records().drop("format", "cells")
    return parse_info_features(
        known_sites.label_training_sites(records, ctx["known_variants"])
    )


def annotate_known_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate each record with its IDs from the known variants catalogue."""
    ctx = QueryContext(spark, data_dir)
    annotated = known_sites.annotate_known_ids(
        ctx.joint_vcfs().records(), ctx["known_variants"]
    )
    return annotated.select(*LINE_KEY, "chr", "pos", "id", "n_ids")


def hard_filter_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply hard filters and return each record's features and FILTER value."""
    filtered = site_filters.apply_hard_filter(
        parse_info_features(QueryContext(spark, data_dir).joint_vcfs().records())
    )
    return filtered.select(*LINE_KEY, "chr", "pos", *FEATURE_KEYS, "failed", "filter")


def label_training_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label records as known, training or truth sites for recalibration."""
    return _load_labelled_sites(QueryContext(spark, data_dir)).select(
        *LINE_KEY, "chr", "pos", *_LABEL_COLUMNS
    )


def recalibration_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each record's VQSLOD score, the model's log-odds that it is a true variant."""
    ctx = QueryContext(spark, data_dir)
    sites = materialize(
        _load_labelled_sites(ctx).select(*LINE_KEY, *_LABEL_COLUMNS, *FEATURE_KEYS)
    )
    scores, _ = recalibrate(sites, ["mode"], ctx.output("recalibration"))
    return scores.select(*LINE_KEY, "mode", "training", "truth", "vqslod")


def sensitivity_tranches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quality-by-depth (QD) thresholds that retain 90, 99, 99.9 and 100 percent of truth sites."""
    return site_filters.compute_sensitivity_tranches(
        _load_labelled_sites(QueryContext(spark, data_dir)), "qd", ["mode"]
    )


def apply_tranches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set each record's FILTER value from its quality-by-depth (QD) tranche."""
    labelled = _load_labelled_sites(QueryContext(spark, data_dir))
    sites = materialize(
        labelled.selectExpr(*LINE_KEY, *_LABEL_COLUMNS, "qd AS score", "filter")
    )
    tranches = site_filters.compute_sensitivity_tranches(sites, "score", ["mode"])
    return site_filters.apply_tranches(sites, tranches, "score", ["mode"]).select(
        *LINE_KEY, "mode", "score", "filter"
    )
