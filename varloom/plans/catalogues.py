"""Importing catalogues from VCF releases. Invalid lines are written to ``{output}.rejected`` with rejection reasons."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from varloom.frames import with_columns, union_by_name, run_concurrently
from varloom.functions.alleles import trim_shared_suffix
from varloom.functions.text import parse_double
from varloom.operators.decompose import split_alts
from varloom.operators.genome import Genome
from varloom.operators.left_alignment import normalize_alleles
from varloom.plans.checks import require_rows
from varloom.schemas import (
    ANCESTRIES,
    KNOWN_VARIANTS_SCHEMA,
    POPULATION_FREQS_SCHEMA,
    REJECTED_LINES_SCHEMA,
    VARIANT_KEY,
)
from varloom.sinks.tables import Table, publish, variant_table
from varloom.sources.vcf import NAME_FROM_PATH_EXPR, VcfFiles, extract_info_value

# Maps each per-ALT column of the population catalogue to its INFO key.
ALLELE_INFO_KEYS = {
    **{f"af_{group}": f"AF_{group}" for group in ("joint", *ANCESTRIES)},
    "ac": "AC",
    "nhomalt": "nhomalt",
}


def import_known_sites(
    spark: SparkSession, resource_paths: Mapping[str, Sequence[str]], output: str
) -> DataFrame:
    """Merge each resource's VCF files or directories into the known variants table, and return the full table.

    Rows are deduplicated by resource, allele and id, so reloading a file is idempotent. Fails if a file is missing or
    empty.
    """
    files = VcfFiles.read_named(spark, resource_paths)
    alleles = with_columns(
        split_alts(files.records(resource=NAME_FROM_PATH_EXPR)),
        allele=trim_shared_suffix("ref", "alt"),
    )
    ids_expr = "transform(split(coalesce(id, '.'), ';'), item -> IF(item IN ('', '.'), NULL, item))"
    sites = alleles.selectExpr(
        "resource", "chr", "pos", "allele.*", f"explode({ids_expr}) AS id"
    )

    table = Table(spark, output, KNOWN_VARIANTS_SCHEMA, ["resource"], VARIANT_KEY)
    rejected_table = Table(spark, f"{table.root}.rejected", REJECTED_LINES_SCHEMA)
    existing_sites = table.read_partitions_of(
        files.listing.selectExpr(f"{NAME_FROM_PATH_EXPR} AS resource")
    )
    rejected_lines = files.problems()
    run_concurrently(
        spark,
        lambda: table.replace_partitions(
            union_by_name(existing_sites, sites).distinct()
        ),
        lambda: rejected_table.replace(
            union_by_name(rejected_table.read_or_empty(), rejected_lines).distinct()
        ),
    )
    return table.read()


def import_population_catalogue(
    files: VcfFiles, genome: Genome, output: str
) -> DataFrame:
    """Overwrite the population catalogue with one normalized row per ALT allele in a release, and return it.

    Missing, non-numeric and non-finite values become null, as do non-integer counts. Fails without overwriting
    anything if there are no valid records.
    """

    def parse_number_sql(column: str, data_type: str) -> str:
        double_expr = parse_double(column)
        bigint_expr = (
            f"coalesce(try_cast({column} AS BIGINT), try_cast({double_expr} AS BIGINT))"
        )
        return (
            double_expr
            if data_type == "double"
            else f"IF({double_expr} % 1 = 0, {bigint_expr}, NULL)"
        )

    records = files.records()
    rejected_lines = files.problems()
    require_rows(records, "valid VCF records")
    array_exprs = {
        name: f"split({extract_info_value('info', key)}, ',')"
        for name, key in ALLELE_INFO_KEYS.items()
    }
    alleles = split_alts(
        with_columns(records, **array_exprs, an=extract_info_value("info", "AN"))
    )
    raw_freqs = with_columns(
        alleles, **{name: f"get({name}, alt_index - 1)" for name in ALLELE_INFO_KEYS}
    )
    parsed_freqs = with_columns(
        raw_freqs,
        **{
            name: parse_number_sql(name, POPULATION_FREQS_SCHEMA[name])
            for name in [*ALLELE_INFO_KEYS, "an"]
        },
    )
    table = variant_table(files.spark, output, POPULATION_FREQS_SCHEMA)
    return run_concurrently(
        files.spark,
        lambda: table.replace(
            normalize_alleles(parsed_freqs.select(*POPULATION_FREQS_SCHEMA), genome)
        ),
        lambda: publish(rejected_lines, f"{table.root}.rejected"),
    )[0]
