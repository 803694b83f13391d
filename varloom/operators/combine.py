"""Merge the single-sample gVCFs of each cohort, keeping samples in long format and reference blocks as intervals."""

from pyspark.sql import DataFrame

from varloom.frames import with_columns, aggregate_by
from varloom.functions.alleles import NON_REF, is_base_sequence
from varloom.functions.genotypes import genotype_index
from varloom.operators.intervals import (
    bin_index_sql,
    flag_covered,
    explode_occupied_bins,
)
from varloom.operators.joins import LookupTable
from varloom.operators.variants import restrict_contigs
from varloom.schemas import SITE_KEY

COMBINE_BIN_WIDTH = 2048

_IS_REFERENCE_BLOCK = f"alts = array('{NON_REF}')"


def filter_variant_records(records: DataFrame) -> DataFrame:
    """Keep records on the called contigs with at least one ALT that is an explicit base sequence."""
    return restrict_contigs(records).where(
        f"NOT {_IS_REFERENCE_BLOCK} AND exists(alts, alt -> {is_base_sequence('alt')})"
    )


def find_candidate_sites(records: DataFrame) -> DataFrame:
    """Return each position where a sample in the cohort has a variant, with all alleles extended to the longest REF.

    The ``*`` allele is added where an upstream deletion spans the site. Deletions are matched as intervals without
    their sequence, so their length does not affect the cost.
    """
    variants = with_columns(
        filter_variant_records(records),
        real_alts=f"filter(alts, alt -> {is_base_sequence('alt')})",
    )
    deletions = variants.where(
        "end_pos > pos AND exists(real_alts, alt -> length(alt) < length(ref))"
    )
    deleted_intervals = deletions.selectExpr(
        "cohort", "chr", "pos + 1 AS start_pos", "end_pos"
    )
    allele_sets = aggregate_by(
        variants, [*SITE_KEY, "ref", "real_alts"], n="count(DISTINCT sample_id)"
    )
    positions = aggregate_by(
        allele_sets,
        SITE_KEY,
        n_records="sum(n)",
        spellings="collect_list(struct(ref, real_alts))",
    )
    sites = flag_covered(
        positions, deleted_intervals, "is_spanned", keys=["cohort", "chr"]
    )
    extended_alts = """transform(spellings, spelling ->
        transform(spelling.real_alts, alt -> concat(alt, substring(ref, length(spelling.ref) + 1))))"""
    return with_columns(
        sites,
        ref="array_min(transform(spellings.ref, own -> named_struct('order', -length(own), 'ref', own))).ref",
        alts=f"concat(sort_array(array_distinct(flatten({extended_alts}))), IF(is_spanned, array('*'), array()))",
    ).select(*SITE_KEY, "ref", "alts", "n_records")


def _owned_stretches(records: DataFrame, sites: DataFrame, width: int) -> DataFrame:
    """Resolve each sample's records into non-overlapping intervals (``first`` to ``last``) per bin containing a site.

    Where records overlap, the one that starts last takes precedence. Deduplicating and resolving overlaps at the record
    level avoids shuffling the much larger sites-by-samples table. A sample has one record per start position, so group
    size is bounded by the bin width plus the records that extend in from earlier bins.
    """
    # Spark uses a sort-based aggregation to collect the rows, which is fastest with a high-cardinality first key.
    group_keys = ["bin", "cohort", "chr", "sample_id"]
    with_allele_info = with_columns(
        records,
        ref_length="length(ref)",
        real_alts=f"IF({_IS_REFERENCE_BLOCK}, array(), transform(alts, alt -> IF({is_base_sequence('alt')}, alt, NULL)))",
        record_ad="IF(exists(real_alts, alt -> alt IS NOT NULL), ad, array(dp))",
        deletion_allele="INT(array_position(transform(real_alts, alt -> length(alt) < ref_length), true))",
        other_allele=f"INT(array_position(alts, '{NON_REF}'))",
    )
    # Alleles are only compared at a record's start position, so avoid copying long ones to every bin the record spans.
    is_start_bin = f"bin = {bin_index_sql('pos', width)}"
    in_site_bins = explode_occupied_bins(
        with_allele_info, "pos", "end_pos", width, sites, ["cohort", "chr"]
    )
    binned = with_columns(
        in_site_bins, real_alts=f"IF({is_start_bin}, real_alts, array())"
    )
    record_fields = "pos, end_pos, ref_length, real_alts, dp, record_ad, pl, deletion_allele, other_allele"
    packed = with_columns(binned, record=f"struct({record_fields})")
    per_bin = aggregate_by(
        packed, group_keys, records="sort_array(collect_set(record))"
    )
    with_overlaps = per_bin.selectExpr(
        *group_keys,
        """inline(transform(records, (record, at) -> named_struct('record', record, 'overlapping', IF(
            get(records, at + 1).pos <= record.end_pos,
            filter(records, later -> later.pos > record.pos AND later.pos <= record.end_pos),
            array()))))""",
    )
    disjoint_intervals = """aggregate(
        overlapping,
        array(named_struct('first', record.pos, 'last', record.end_pos)),
        (owned, later) -> filter(
            flatten(transform(owned, stretch -> array(
                named_struct('first', stretch.first, 'last', least(stretch.last, later.pos - 1)),
                named_struct('first', greatest(stretch.first, later.end_pos + 1), 'last', stretch.last)))),
            stretch -> stretch.first <= stretch.last))"""
    return with_overlaps.selectExpr(
        *group_keys,
        "record.pos AS record_pos",
        "record.pl AS record_pl",
        *(
            f"record.{name} AS {name}"
            for name in ("ref_length", "real_alts", "dp", "record_ad")
        ),
        *(
            f"nullif(record.{name}, 0) AS {name}"
            for name in ("deletion_allele", "other_allele")
        ),
        f"inline({disjoint_intervals})",
    )


def _remap_to_site_alleles(site_records: DataFrame) -> DataFrame:
    """Remap each record's allele depths and genotype likelihoods to the site's alleles."""
    # The record's allele index for each site allele, or null if the sample did not observe that allele.
    allele_indices = """concat(array(0), CASE
        WHEN size(real_alts) = 0 AND deletion_allele IS NULL THEN array_repeat(INT(NULL), size(alts))
        WHEN record_pos < pos THEN transform(alts, alt -> IF(alt = '*', deletion_allele, NULL))
        ELSE transform(alts, alt -> array_min(transform(real_alts,
            (own, at) -> IF(concat(own, substring(ref, ref_length + 1)) = alt, at + 1, NULL))))
    END)"""
    biallelic_alt = "coalesce(own_alleles[1], other_allele)"
    allele_j = "coalesce(own_alleles[j], other_allele)"
    allele_k = "coalesce(allele, other_allele)"
    pl_index = genotype_index(
        f"least({allele_j}, {allele_k})", f"greatest({allele_j}, {allele_k})"
    )
    likelihoods = f"""CASE
        WHEN size(alts) = 1 THEN array(
            get(record_pl, 0),
            get(record_pl, {genotype_index("0", biallelic_alt)}),
            get(record_pl, {genotype_index(biallelic_alt, biallelic_alt)}))
        WHEN other_allele IS NOT NULL OR forall(own_alleles, allele -> allele IS NOT NULL) THEN
            flatten(transform(own_alleles, (allele, k) -> transform(sequence(0, k), j -> get(record_pl, {pl_index}))))
    END"""
    return with_columns(
        site_records,
        own_alleles=allele_indices,
        likelihoods=likelihoods,
        ad="transform(own_alleles, allele -> coalesce(get(record_ad, allele), 0))",
        pl="IF(forall(likelihoods, value -> value IS NOT NULL), likelihoods, NULL)",
    )


def combine_gvcfs(records: DataFrame, width: int = COMBINE_BIN_WIDTH) -> DataFrame:
    """Return one row per candidate site and covered sample, with ``ad`` and ``pl`` for the site's ``ref`` and ``alts``.

    Alleles that a sample did not observe fall back to that sample's ``<NON_REF>`` likelihoods.
    """
    candidates = find_candidate_sites(records).drop("n_records")
    sites = LookupTable(
        with_columns(candidates, bin=bin_index_sql("pos", width)),
        ["cohort", "chr", "bin"],
    )
    intervals = _owned_stretches(restrict_contigs(records), sites.table, width)
    site_records = sites.attach(
        intervals, "pos", "ref", "alts", condition="pos >= first AND pos <= last"
    )
    return _remap_to_site_alleles(site_records).select(
        *SITE_KEY, "ref", "alts", "sample_id", "record_pos", "dp", "ad", "pl"
    )
