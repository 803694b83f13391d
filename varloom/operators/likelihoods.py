"""Site statistics computed from genotype likelihoods instead of hard calls (Li 2011).

Identical likelihoods at a site are deduplicated and weighted by their sample count, then packed into bounded-size
blocks for processing with NumPy. Both statistics are sums over samples, so a site with multiple blocks is distributed
across multiple tasks.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from varloom.frames import (
    with_columns,
    with_columns_no_pushdown,
    materialize,
    materialize_with_metrics,
    union_by_name,
    aggregate_by,
)
from varloom.functions.genotypes import genotype_index
from varloom.operators.genotyping import IS_INFORMATIVE
from varloom.operators.joins import skew_join
from varloom.schemas import SITE_KEY

BLOCK_SIZE = 2000
EM_ITERATIONS = 25
HETEROZYGOSITY = 0.001

_MIN_FREQUENCY = 1e-9
_MIN_QUAL = 0.001
_PHRED_TO_LOG = -math.log(10) / 10


def _filter_informative(combined: DataFrame) -> DataFrame:
    return with_columns_no_pushdown(combined, is_informative=IS_INFORMATIVE).where(
        "is_informative"
    )


def _pack_pl_blocks(df: DataFrame, block_size: int) -> tuple[DataFrame, bool]:
    """Pack each site's distinct ``pl`` arrays and their counts into blocks.

    Return the blocks and whether any site spans more than one block.
    """
    site_columns = [name for name in df.columns if name != "pl"]
    pl_counts = materialize(aggregate_by(df, [*site_columns, "pl"], n="count(*)"))
    site_sizes, metrics = materialize_with_metrics(
        aggregate_by(
            pl_counts,
            SITE_KEY,
            n_samples="sum(n)",
            n_blocks=f"ceil(count(*) / {block_size})",
        ),
        split="count_if(n_blocks > 1)",
    )
    salted = with_columns(
        skew_join(pl_counts, site_sizes, SITE_KEY, "left"),
        salt="pmod(xxhash64(pl), n_blocks)",
    )
    blocks = aggregate_by(
        salted,
        [*site_columns, "n_samples", "n_blocks", "salt"],
        block="collect_list(struct(pl, n))",
    )
    return blocks, metrics["split"] > 0


def _unpack_pl_blocks(blocks: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the PL matrix, the sample count per row and the row count per block. PL arrays must have equal length."""
    entries = blocks.flatten()
    pl = (
        entries.field("pl")
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(entries), -1)
    )
    return pl, entries.field("n").to_numpy(), pc.list_value_length(blocks).to_numpy()


def _elementwise_sum_sql(array_column: str) -> str:
    """Build a SQL aggregate that sums a group's arrays element-wise."""
    merge_expr = (
        "zip_with(total, vector, (so_far, value) -> coalesce(so_far, 0) + value)"
    )
    return f"aggregate(collect_list({array_column}), CAST(array() AS ARRAY<DOUBLE>), (total, vector) -> {merge_expr})"


def _em_update(
    iterations: int, blocks: pa.Array, frequencies: pa.Array, n_samples: pa.Array
) -> pa.Array:
    """Compute each block's contribution to its site's updated allele frequencies.

    Running more than one iteration is only valid for single-block sites.
    """
    alleles_per_block = pc.list_value_length(frequencies).to_numpy()
    offsets = np.concatenate([[0], np.cumsum(alleles_per_block)])
    values = frequencies.flatten().to_numpy().copy()
    for n_alleles in np.unique(alleles_per_block):
        rows = np.flatnonzero(alleles_per_block == n_alleles)
        indices = offsets[rows, None] + np.arange(n_alleles)
        high, low = np.tril_indices(n_alleles)
        dosages = np.eye(n_alleles)[low] + np.eye(n_alleles)[high]
        pl, counts, sizes = _unpack_pl_blocks(blocks.take(rows))
        likelihood = np.exp(
            _PHRED_TO_LOG * (pl - pl.min(axis=1, keepdims=True))
        ) * np.where(low == high, 1, 2)
        frequency = values[indices]
        n_chromosomes = 2 * n_samples.to_numpy()[rows, None]
        for _ in range(iterations):
            weight = likelihood * np.repeat(
                frequency[:, low] * frequency[:, high], sizes, axis=0
            )
            weight *= (counts / weight.sum(axis=1))[:, None]
            frequency = (
                np.add.reduceat(weight, np.cumsum(sizes) - sizes)
                @ dosages
                / n_chromosomes
            )
        values[indices] = frequency
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def estimate_allele_frequencies(
    combined: DataFrame, iterations: int = EM_ITERATIONS, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Estimate the frequency ``af`` per site and allele by expectation-maximization, starting from uniform frequencies.

    Single-block sites run all iterations within one task. Larger sites require one Spark job per iteration.
    """

    def run_em_steps(blocks: DataFrame, n_steps: int) -> DataFrame:
        em_udf = arrow_udf(
            lambda block, initial, n: _em_update(n_steps, block, initial, n),
            "array<double>",
        )
        return blocks.withColumn(
            "frequencies", em_udf("block", "frequencies", "n_samples")
        )

    site_columns = [*SITE_KEY, "alleles", "n_samples"]
    likelihoods = _filter_informative(combined).selectExpr(
        *SITE_KEY, "array_prepend(alts, ref) AS alleles", "pl"
    )
    blocks, has_split_sites = _pack_pl_blocks(likelihoods, block_size)
    blocks = with_columns(
        blocks, frequencies="array_repeat(1 / size(alleles), size(alleles))"
    )
    estimates = run_em_steps(blocks.where("n_blocks = 1"), iterations).select(
        *site_columns, "frequencies"
    )
    if has_split_sites:
        split_sites = materialize(blocks.where("n_blocks > 1"))
        split_estimates = split_sites.select(*site_columns, "frequencies").distinct()
        for _ in range(iterations):
            partial_sums = run_em_steps(
                skew_join(
                    split_sites.select(*SITE_KEY, "block"), split_estimates, SITE_KEY
                ),
                1,
            )
            split_estimates = materialize(
                aggregate_by(
                    partial_sums,
                    site_columns,
                    frequencies=_elementwise_sum_sql("frequencies"),
                )
            )
        estimates = union_by_name(estimates, split_estimates)
    return estimates.selectExpr(
        *site_columns, "posexplode(frequencies) AS (allele_index, af)"
    ).selectExpr(
        *SITE_KEY,
        "allele_index",
        "alleles[allele_index] AS allele",
        "n_samples",
        f"IF(af < {_MIN_FREQUENCY}, 0, af) AS af",
    )


def _compute_quadrature(n_samples: int) -> tuple[np.ndarray, np.ndarray]:
    """Compute the Fejér quadrature nodes for ``compute_site_quality_posterior``.

    Return each node's log odds and log(weight * prior). With 2n nodes the rule is exact for n samples. The integrand
    is a positive mixture of beta kernels with an angular width of at least 1/sqrt(2n), so 14 sqrt(n) nodes are enough
    for double precision.
    """
    n_nodes = min(2 * n_samples, math.ceil(14 * math.sqrt(n_samples)))
    indices = np.arange(n_nodes)
    half_angle = (indices + 0.5) * np.pi / (2 * n_nodes)
    moments = np.zeros(n_nodes)
    moments[0], moments[2::2] = 1, 2 / (1 - indices[2::2] ** 2.0)
    weights = (
        2
        * np.fft.ifft(
            moments * np.exp(0.5j * np.pi * indices / n_nodes), 2 * n_nodes
        ).real[:n_nodes]
    )
    log_alt = 2 * np.log(np.sin(half_angle))
    log_ref = 2 * np.log(np.cos(half_angle))
    prior_odds = HETEROZYGOSITY / (
        1 - HETEROZYGOSITY * (1 / np.arange(1, 2 * n_samples + 1)).sum()
    )
    return (
        log_alt - log_ref,
        np.log(weights * prior_odds) + 2 * n_samples * log_ref - log_alt,
    )


def _compute_quadrature_batch(n_samples: pa.Array) -> tuple[pa.ListArray, pa.ListArray]:
    """Return ``_compute_quadrature`` for each row, evaluated once per distinct sample count."""
    encoded_counts = n_samples.dictionary_encode()
    log_odds, log_weights = zip(
        *map(_compute_quadrature, encoded_counts.dictionary.to_pylist())
    )
    return pa.array(log_odds).take(encoded_counts.indices), pa.array(log_weights).take(
        encoded_counts.indices
    )


def _compute_node_log_ratios(blocks: pa.Array, n_samples: pa.Array) -> pa.Array:
    """Compute the log-likelihood ratio per block and quadrature node, relative to all samples being 0/0."""
    nodes, _ = _compute_quadrature_batch(n_samples)
    log_odds = nodes.values.to_numpy()
    offsets = nodes.offsets.to_numpy()
    # Sort by descending node count so that the blocks with a k-th node form a prefix.
    order = np.argsort(-np.diff(offsets))
    node_offsets = offsets[order]
    n_nodes = np.diff(offsets)[order]
    pl, counts, sizes = _unpack_pl_blocks(blocks.take(order))
    log_het = _PHRED_TO_LOG * pl[:, 0] + math.log(2)
    log_hom = _PHRED_TO_LOG * pl[:, 1]
    evidence = np.empty(len(log_odds))
    starts = np.cumsum(sizes) - sizes
    for k in range(n_nodes[0]):
        indices = node_offsets[n_nodes > k] + k
        logits = np.repeat(log_odds[indices], sizes[: len(indices)])
        log_carrier = np.logaddexp(
            log_het[: len(logits)] + logits, log_hom[: len(logits)] + 2 * logits
        )
        evidence[indices] = np.add.reduceat(
            counts[: len(logits)] * np.logaddexp(0, log_carrier), starts[: len(indices)]
        )
    return pa.ListArray.from_arrays(nodes.offsets, evidence)


def _compute_phred_posterior(evidence: pa.Array, n_samples: pa.Array) -> pa.Array:
    (_, log_weights), log_ratios = (
        _compute_quadrature_batch(n_samples),
        evidence.flatten().to_numpy(),
    )
    with np.errstate(divide="ignore"):
        log_terms = (
            log_weights.values.to_numpy() + log_ratios + np.log(-np.expm1(-log_ratios))
        )
    log_odds = np.logaddexp.reduceat(log_terms, log_weights.offsets.to_numpy()[:-1])
    return pa.array(np.logaddexp(0, log_odds) / -_PHRED_TO_LOG)


def compute_site_quality_posterior(
    combined: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Compute each site's ``qual``, the Phred-scaled posterior probability that no sample carries an ALT allele.

    The prior for c ALT copies is 0.001/c. The standard recursion over allele counts is sequential and quadratic in the
    sample count. Since 1/(c * C(2n, c)) is the beta integral of f^(c-1) (1-f)^(2n-c), the sum over counts can instead
    be written as an integral, over the allele frequency f, of a product of per-sample terms. At each quadrature node
    that product is a sum of logs, which can be distributed across any number of tasks.
    """
    ref_het_indices = f"transform(alts, (alt, at) -> {genotype_index('0', 'at + 1')})"
    alt_only_pl = f"filter(pl, (value, place) -> place > 0 AND NOT array_contains({ref_het_indices}, place))"
    biallelic = with_columns(
        _filter_informative(combined),
        het=f"IF(size(pl) = 3, pl[1], array_min(transform({ref_het_indices}, place -> pl[place])))",
        hom=f"IF(size(pl) = 3, pl[2], array_min({alt_only_pl}))",
    ).selectExpr(*SITE_KEY, "array(BIGINT(het) - pl[0], BIGINT(hom) - pl[0]) AS pl")
    blocks, _ = _pack_pl_blocks(biallelic, block_size)
    evidence = blocks.withColumn(
        "evidence",
        arrow_udf(_compute_node_log_ratios, "array<double>")("block", "n_samples"),
    )
    sites = aggregate_by(
        evidence, [*SITE_KEY, "n_samples"], evidence=_elementwise_sum_sql("evidence")
    )
    scored = sites.withColumn(
        "qual", arrow_udf(_compute_phred_posterior, "double")("evidence", "n_samples")
    )
    return scored.selectExpr(
        *SITE_KEY, "n_samples", f"IF(qual < {_MIN_QUAL}, 0, qual) AS qual"
    )
