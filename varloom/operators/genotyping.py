"""Call per-sample genotypes and compute per-site allele counts from combined gVCF records."""

from pyspark.sql import DataFrame

from varloom.frames import with_columns, aggregate_by
from varloom.functions.genotypes import genotype_index
from varloom.schemas import SITE_KEY

MAX_GQ = 99
MIN_SITE_QUAL = 30

# Likelihoods that are missing or all equal carry no information about the genotype.
IS_INFORMATIVE = "coalesce(array_min(pl) < array_max(pl), false)"


def call_genotypes(combined: DataFrame) -> DataFrame:
    """Call the most likely diploid genotype for each row.

    Adds ``gt`` with its ``low_allele`` and ``high_allele``, ``gq``, and ``alt_evidence``, the Phred-scaled likelihood
    ratio of the called genotype to 0/0.
    """
    return with_columns(
        combined,
        _best=f"IF({IS_INFORMATIVE}, INT(array_position(pl, array_min(pl))) - 1, NULL)",
        high_allele="INT((sqrt(8D * _best + 1) - 1) / 2)",
        low_allele=f"_best - {genotype_index('0', 'high_allele')}",
        gt="coalesce(concat(low_allele, '/', high_allele), './.')",
        gq=f"IF(_best IS NULL, NULL, INT(least(BIGINT(get(sort_array(pl), 1)) - array_min(pl), {MAX_GQ})))",
        alt_evidence="IF(_best IS NULL, 0, BIGINT(get(pl, 0)) - array_min(pl))",
    ).drop("_best")


def call_sites(calls: DataFrame, min_qual: float = MIN_SITE_QUAL) -> DataFrame:
    """Aggregate calls per site, and drop sites whose ``qual``, the sum of ``alt_evidence``, is below ``min_qual``.

    Calls are pre-aggregated by genotype, so a site's group has one row per genotype rather than per sample.
    ``carrier_dp`` is the total depth of the calls that carry an ALT.
    """
    site_columns = [*SITE_KEY, "ref", "alts"]
    per_genotype = aggregate_by(
        calls,
        [*site_columns, "low_allele", "high_allele"],
        n="count(*)",
        evidence="sum(alt_evidence)",
        dp="sum(dp)",
    )
    allele_count = "genotype.n * (IF(genotype.low_allele = at + 1, 1, 0) + IF(genotype.high_allele = at + 1, 1, 0))"
    sites = aggregate_by(
        per_genotype,
        site_columns,
        qual="DOUBLE(sum(evidence))",
        ac="collect_list(struct(low_allele, high_allele, n))",
        an="2 * sum(IF(high_allele IS NULL, 0, n))",
        n_carriers="sum(IF(high_allele > 0, n, 0))",
        dp="coalesce(sum(dp), 0)",
        carrier_dp="sum(dp) FILTER (WHERE high_allele > 0)",
    ).where(f"qual >= {min_qual}")
    return with_columns(
        sites,
        ac=f"transform(alts, (alt, at) -> aggregate(ac, 0L, (total, genotype) -> total + {allele_count}))",
    )
