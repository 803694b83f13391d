"""Variant quality score recalibration: the log odds of good- vs. bad-site Gaussian mixtures (DePristo et al. 2011).

Fitting a mixture takes one pass over the sites, regardless of the number of groups or iterations. Spark bins the
standardized features into a fixed grid and aggregates each cell's count and first and second moments. These are the
sufficient statistics of a Gaussian, so expectation-maximization can run on the cells, with all sites in a cell sharing
the same responsibilities (Verbeek, Nunnink and Vlassis 2006). Every site contributes to the fit, while the input to
each fitting task is bounded by the grid size.
"""

from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from varloom.frames import with_columns, materialize, aggregate_by
from varloom.functions.text import finite_or_null
from varloom.operators.joins import LookupTable
from varloom.operators.site_features import FEATURE_KEYS
from varloom.schemas import columns, to_ddl

# Each feature has bins -3 to 3, which widen with distance from the training mean.
_GRID_STEPS = 3
# Quantize standardized features to multiples of 1/256 so their sums are exact regardless of summation order.
_RESOLUTION = 256
# Features and z-scores are log-compressed beyond these scales. The transform is monotonic.
_FEATURE_SCALE = 1_000_000
_DEVIATION_SCALE = 30
# Phred-scaled prior for sites not found in any resource.
_NOVEL_PRIOR = 2.0

# Covariance regularization: shrink towards the identity with this pseudo-count of sites, then add a variance floor.
_SHRINKAGE_SITES = 5.0
_VARIANCE_FLOOR = 0.05

_N_TERMS = len(FEATURE_KEYS) + 1
_UPPER_TRIANGLE_INDICES = np.triu_indices(_N_TERMS)
_STANDARDIZED_COLUMNS = [f"_z_{name}" for name in FEATURE_KEYS]
# Per-site moment terms: all pairwise products of 1 and the standardized features.
_MOMENT_PRODUCTS = [
    f"{a} * {b}"
    for a, b in combinations_with_replacement(["1D", *_STANDARDIZED_COLUMNS], 2)
]


@dataclass(frozen=True)
class MixtureSettings:
    """Hyperparameters for both mixtures. ``worst_share`` is the fraction of all sites used to train the bad mixture."""

    min_training_sites: int = 20
    good_components: int = 3
    bad_components: int = 2
    worst_share: float = 0.1
    iterations: int = 40
    seed: int = 0


def _signed_log_sql(expr: str, scale: int) -> str:
    return f"({scale}D * signum({expr}) * log1p(abs({expr}) / {scale}D))"


def _model_feature_sql(name: str) -> str:
    """Build the SQL expression that preprocesses a feature. MQ is null for indels; long-tailed FS is log-scaled."""
    expr = {"mq": "IF(mode = 'INDEL', NULL, mq)", "fs": _signed_log_sql("fs", 1)}.get(
        name, name
    )
    return f"IF({finite_or_null(expr)} IS NULL, NULL, {_signed_log_sql(expr, _FEATURE_SCALE)})"


def _compute_feature_scales(
    sites: DataFrame, by: list[str], min_training_sites: int
) -> LookupTable:
    """Compute feature means and standard deviations over the training sites of each group that has enough of them.

    Results are cast to single precision to mask rounding differences caused by Spark's summation order.
    """
    training_stats = aggregate_by(
        sites.where("training"),
        by,
        n="count(*)",
        _means=f"array({', '.join(f'FLOAT(avg({_model_feature_sql(name)}))' for name in FEATURE_KEYS)})",
        _deviations=f"array({', '.join(f'FLOAT(stddev_pop({_model_feature_sql(name)}))' for name in FEATURE_KEYS)})",
    ).where(f"n >= {min_training_sites}")
    return LookupTable(
        with_columns(
            training_stats,
            _deviations="transform(_deviations, value -> IF(value > 1e-6, value, 1))",
        ),
        by,
    )


def _standardize_features(sites: DataFrame, scales: LookupTable) -> DataFrame:
    """Add ``_STANDARDIZED_COLUMNS`` and the ``_used`` feature mask, which is null for groups not in ``scales``."""

    def standardize_sql(index: int, name: str) -> str:
        z_score = (
            f"coalesce((_value_{name} - _means[{index}]) / _deviations[{index}], 0)"
        )
        return f"rint({_RESOLUTION} * {_signed_log_sql(z_score, _DEVIATION_SCALE)}) / {_RESOLUTION}"

    scaled = with_columns(
        scales.attach(sites, "_means", "_deviations", how="left"),
        **{f"_value_{name}": _model_feature_sql(name) for name in FEATURE_KEYS},
        **{
            f"_z_{name}": standardize_sql(index, name)
            for index, name in enumerate(FEATURE_KEYS)
        },
    )
    return scaled.selectExpr(
        *sites.columns,
        *_STANDARDIZED_COLUMNS,
        "transform(_means, mean -> mean IS NOT NULL) AS _used",
    )


def _compute_quadratic_forms(
    moments: np.ndarray, feature_indices: np.ndarray
) -> np.ndarray:
    """Convert each component's summed moments to a matrix Q with log(weight * density) = u'Qu at u = (1, features)."""
    forms = np.zeros_like(moments)
    feature_block = np.ix_(feature_indices, feature_indices)
    identity = np.eye(len(feature_indices))
    for form, component_moments in zip(forms, moments):
        n = component_moments[0, 0]
        mean = component_moments[0, feature_indices] / n
        scatter = component_moments[feature_block] - n * np.outer(mean, mean)
        covariance = (scatter + _SHRINKAGE_SITES * identity) / (
            n + _SHRINKAGE_SITES
        ) + _VARIANCE_FLOOR * identity
        precision = np.linalg.inv(covariance)
        form[feature_block] = -precision / 2
        form[0, feature_indices] = form[feature_indices, 0] = precision @ mean / 2
        log_weight = np.log(n / moments[:, 0, 0].sum())
        form[0, 0] = (
            log_weight
            - (mean @ precision @ mean + np.linalg.slogdet(2 * np.pi * covariance)[1])
            / 2
        )
    return forms


def _compute_mean_log_densities(cells: np.ndarray, forms: np.ndarray) -> np.ndarray:
    return np.tensordot(cells, forms, axes=([1, 2], [1, 2])) / cells[:, :1, 0]


def _fit_mixture(
    grid: pa.Table, n_components: int, settings: MixtureSettings
) -> list[list[float]]:
    """Fit a Gaussian mixture to one group's grid and return each component's coefficients for ``_MOMENT_PRODUCTS``."""
    cells = np.zeros((len(grid), _N_TERMS, _N_TERMS))
    cells[:, *_UPPER_TRIANGLE_INDICES] = cells[:, *_UPPER_TRIANGLE_INDICES[::-1]] = (
        np.array(grid.sort_by("_cell")["_moments"].to_pylist())
    )
    feature_indices = 1 + np.flatnonzero(grid["_used"][0].as_py())
    counts = cells[:, 0, 0]
    centroids = cells[:, 0, 1:] / cells[:, :1, 0]
    rng = np.random.default_rng(settings.seed)
    initial_means = centroids[
        rng.choice(
            len(cells),
            min(n_components, len(cells)),
            replace=False,
            p=counts / counts.sum(),
        )
    ]
    log_densities = -((centroids[:, None] - initial_means) ** 2).sum(axis=2) / 2
    for _ in range(settings.iterations):
        responsibilities = np.exp(
            log_densities - np.logaddexp.reduce(log_densities, axis=1, keepdims=True)
        )
        moments = np.tensordot(responsibilities.T, cells, axes=1)
        forms = _compute_quadratic_forms(
            moments[moments[:, 0, 0] > 1e-6], feature_indices
        )
        log_densities = _compute_mean_log_densities(cells, forms)
    return (forms * (2 - np.eye(_N_TERMS)))[:, *_UPPER_TRIANGLE_INDICES].tolist()


def _with_log_density(
    sites: DataFrame,
    training_sites: DataFrame,
    by: list[str],
    output_column: str,
    n_components: int,
    settings: MixtureSettings,
) -> DataFrame:
    """Fit a mixture per group on ``training_sites`` and add each site's log density under its group's mixture."""
    bin_exprs = (
        f"least(greatest(INT(rint(asinh({z}))), -{_GRID_STEPS}), {_GRID_STEPS})"
        for z in _STANDARDIZED_COLUMNS
    )
    cell_id = " + ".join(
        f"{bin_expr} * {(2 * _GRID_STEPS + 1) ** index}"
        for index, bin_expr in enumerate(bin_exprs)
    )
    sums = ", ".join(f"sum({product})" for product in _MOMENT_PRODUCTS)
    grids = aggregate_by(
        with_columns(training_sites, _cell=cell_id),
        [*by, "_used", "_cell"],
        _moments=f"array({sums})",
    )

    def fit_group(grid: pa.Table) -> pa.Table:
        mixture = pa.array([_fit_mixture(grid, n_components, settings)])
        return grid.select(by).slice(0, 1).append_column("_mixture", mixture)

    schema = to_ddl(columns("string", *by) | {"_mixture": "array<array<double>>"})
    mixtures = LookupTable(grids.groupBy(*by).applyInArrow(fit_group, schema), by)
    quadratic_form = " + ".join(
        f"component[{index}] * {product}"
        for index, product in enumerate(_MOMENT_PRODUCTS)
    )
    return with_columns(
        mixtures.attach(sites, "_mixture", how="left"),
        _logs=f"transform(_mixture, component -> {quadratic_form})",
        _top="array_max(_logs)",
        **{
            output_column: "_top + ln(aggregate(_logs, 0D, (total, one) -> total + exp(one - _top)))"
        },
    ).drop("_mixture", "_logs", "_top")


def score_sites(
    sites: DataFrame, by: list[str], settings: MixtureSettings = MixtureSettings()
) -> DataFrame:
    """Add ``vqslod`` to labelled sites with features; higher is better. Models are trained per ``by`` group.

    The good mixture is fitted to the training sites, and the bad mixture to the sites with the lowest density under
    the good one. Scores are null for groups with too few training sites and finite otherwise, as missing features are
    imputed with the mean. ``sites`` is scanned three times, so pass a materialized table.
    """
    scaled = _standardize_features(
        sites, _compute_feature_scales(sites, by, settings.min_training_sites)
    )
    training_sites = scaled.where("training AND _used IS NOT NULL")
    good_scores = materialize(
        _with_log_density(
            scaled, training_sites, by, "_good", settings.good_components, settings
        )
    )
    # Round to limit the number of distinct values the exact percentile has to track.
    rounded = with_columns(
        good_scores.where("_good IS NOT NULL"), _fit="round(asinh(_good), 3)"
    )
    cutoffs = aggregate_by(
        rounded, by, _cutoff=f"percentile(_fit, {settings.worst_share})"
    )
    worst_sites = LookupTable(cutoffs, by).attach(
        rounded, "_cutoff", condition="_fit <= _cutoff"
    )
    scored = _with_log_density(
        good_scores, worst_sites, by, "_bad", settings.bad_components, settings
    )
    prior_log_odds = f"log10(power(10, coalesce(prior, {_NOVEL_PRIOR}D) / 10) - 1)"
    return scored.selectExpr(
        *sites.columns,
        f"round((_good - _bad) / ln(10) + {prior_log_odds}, 4) AS vqslod",
    )
