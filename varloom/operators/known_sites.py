"""Matching multi-allelic records against catalogues of known variants."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from varloom.frames import with_columns, aggregate_by
from varloom.functions.alleles import trim_shared_suffix
from varloom.functions.text import is_one_of, literal
from varloom.operators.joins import skew_join
from varloom.operators.variants import classify_variants, drop_reference_blocks


@dataclass(frozen=True)
class KnownSitesResource:
    """A known-sites resource and its roles in variant recalibration. ``prior`` is Phred-scaled."""

    name: str
    modes: tuple[str, ...]
    roles: tuple[str, ...]
    prior: float


RESOURCES = (
    KnownSitesResource("hapmap", ("SNP",), ("training", "truth"), 15.0),
    KnownSitesResource("omni", ("SNP",), ("training", "truth"), 12.0),
    KnownSitesResource("1000G", ("SNP",), ("training",), 10.0),
    KnownSitesResource("mills", ("INDEL",), ("training", "truth"), 12.0),
    KnownSitesResource("dbsnp", ("SNP", "INDEL"), ("known",), 2.0),
)
ROLES = ("known", "training", "truth")


def _with_catalogue_matches(
    records: DataFrame, catalogue: DataFrame, value_col: str
) -> DataFrame:
    """Add ``_matches``: the sorted, distinct ``value_col`` values of catalogue rows matching any of the record's alleles.

    The catalogue is pre-aggregated to one row per position, so the join neither duplicates records nor needs a regroup.
    """
    entry_sql = f"named_struct('allele', struct(ref, alt), 'value', {value_col})"
    non_null_entries = catalogue.where(f"{value_col} IS NOT NULL")
    entries_by_position = aggregate_by(
        non_null_entries, ["chr", "pos"], _entries=f"collect_set({entry_sql})"
    )
    return with_columns(
        skew_join(records, entries_by_position, ["chr", "pos"], "left"),
        _alleles=f"transform(alts, alt -> {trim_shared_suffix('ref', 'alt')})",
        _matches="""sort_array(array_distinct(coalesce(
            filter(_entries, entry -> array_contains(_alleles, entry.allele)).value, array())))""",
    ).drop("_entries", "_alleles")


def annotate_known_ids(records: DataFrame, known_variants: DataFrame) -> DataFrame:
    """Set ``id`` to the dbSNP IDs of the record's alleles and ``n_ids`` to their count. Unmatched records keep their ``id``."""
    matched = _with_catalogue_matches(
        records, known_variants.where("resource = 'dbsnp'"), "id"
    )
    annotated = with_columns(
        matched,
        n_ids="size(_matches)",
        id="IF(size(_matches) > 0, array_join(_matches, ';'), id)",
    )
    return annotated.drop("_matches")


def label_training_sites(
    records: DataFrame,
    known_variants: DataFrame,
    resources: tuple[KnownSitesResource, ...] = RESOURCES,
) -> DataFrame:
    """Add ``mode``, the role flags ``known``, ``training`` and ``truth``, and ``prior`` to each variant record."""

    def in_resource_sql(resource: KnownSitesResource) -> str:
        return f"(array_contains(_matches, {literal(resource.name)}) AND {is_one_of('mode', resource.modes)})"

    sites = classify_variants(drop_reference_blocks(records)).selectExpr(
        *records.columns, "IF(variant_class IN ('SNP', 'MNP'), 'SNP', 'INDEL') AS mode"
    )
    catalogue = known_variants.where(
        is_one_of("resource", [resource.name for resource in resources])
    )
    role_exprs = {
        role: " OR ".join(
            [
                "false",
                *(
                    in_resource_sql(resource)
                    for resource in resources
                    if role in resource.roles
                ),
            ]
        )
        for role in ROLES
    }
    priors_sql = ", ".join(
        f"IF({in_resource_sql(resource)}, {resource.prior}D, NULL)"
        for resource in resources
    )
    labelled = with_columns(
        _with_catalogue_matches(sites, catalogue, "resource"),
        **role_exprs,
        prior=f"array_max(array({priors_sql}))",
    )
    return labelled.drop("_matches")
