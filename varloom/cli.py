"""Rare-variant analytics for sequencing cohorts. Input tables are Parquet or the published output of a command."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from varloom import schemas
from varloom.errors import InvalidInputError, MissingInputError, VarloomError
from varloom.frames import with_columns, union_by_name, aggregate_by
from varloom.functions.text import literal
from varloom.operators.annotation import AnnotationSources
from varloom.operators.benchmark import TRUTH_CALLER
from varloom.operators.call_sets import CallSet
from varloom.operators.decompose import split_alts
from varloom.operators.genome import Genome
from varloom.operators.qc import QcThresholds
from varloom.operators.rare import MAX_AF
from varloom.operators.summary import MIN_LAD
from varloom.plans import (
    annotation,
    catalogues,
    families,
    intake,
    normalization,
    variant_store,
)
from varloom.plans.benchmark import benchmark_vcfs, caller_benchmark
from varloom.plans.end_to_end import MIN_COHORT_FILES, GvcfsToWarehouse
from varloom.plans.joint_genotyping import run_joint_genotyping
from varloom.plans.rare_variants import RareVariantTables
from varloom.queries.catalogue import QUERIES
from varloom.session import build_session
from varloom.sinks.tables import Table, publish
from varloom.sinks.versions import VersionedFolder
from varloom.sources.files import list_files
from varloom.sources.qc_reports import read_qc_reports
from varloom.sources.regions import read_regions
from varloom.sources.tables import InputTables, read_table
from varloom.sources.vcf import VcfFiles
from varloom.streaming.genotypes import CarrierAlertStream, VariantSummaryStream
from varloom.streaming.intake import GvcfArrivalStream, QcManifestStream
from varloom.streaming.sources import await_all, read_parquet_stream

COMMANDS: dict[str, Callable[..., None]] = {}


def command(function: Callable[..., None]) -> Callable[..., None]:
    """Register a function as a subcommand.

    Parameters after ``spark`` become positional arguments, or options if they have defaults.
    """
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


def _table(spark: SparkSession, path: str, schema: schemas.Schema) -> DataFrame:
    if VersionedFolder(spark, path).latest():
        return Table.open(spark, path).read().select(*schema)
    return read_table(spark, path, schema)


def _read_vcfs(spark: SparkSession, path: str) -> VcfFiles:
    latest_version = VersionedFolder(spark, path).latest()
    return VcfFiles.read(spark, latest_version.path if latest_version else path)


def _parse_named_paths(text: str) -> dict[str, list[str]]:
    """Parse ``NAME=PATH,NAME=PATH`` into a list of paths per name. Names may repeat."""
    paths_by_name: dict[str, list[str]] = {}
    for name, _, path in (item.partition("=") for item in text.split(",")):
        if not path:
            raise InvalidInputError(f"expected NAME=PATH, not {name}")
        paths_by_name.setdefault(name, []).append(path)
    return paths_by_name


def _load_genome(spark: SparkSession, path: str) -> Genome:
    return Genome.from_tiles(_table(spark, path, schemas.GENOME_TILES_SCHEMA))


def _publish_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        publish(df, output)
    else:
        df.show(truncate=False)


@command
def load_genome(spark: SparkSession, fasta: str, output: str) -> None:
    """Load an indexed FASTA genome into the tables OUTPUT/tiles and OUTPUT/contigs."""
    intake.load_genome(spark, fasta, output)


@command
def load_reads(spark: SparkSession, sam: str, output: str) -> None:
    """Load SAM files into a table of reads. Invalid lines are written to OUTPUT.rejected."""
    intake.load_alignments(spark, sam, output)


@command
def load_gvcfs(spark: SparkSession, gvcfs: str, output: str) -> None:
    """Load gVCFs from a folder or .tsv manifest into a table of records. Each file's folder determines its cohort."""
    (intake.load_listed_gvcfs if gvcfs.endswith(".tsv") else intake.load_gvcfs)(
        spark, gvcfs, output
    )


@command
def import_known_sites(spark: SparkSession, vcfs: str, output: str) -> None:
    """Import known-sites catalogues, given as RESOURCE=VCF,RESOURCE=VCF, into the table used by 'genotype'."""
    catalogues.import_known_sites(spark, _parse_named_paths(vcfs), output)


@command
def import_population(spark: SparkSession, vcfs: str, genome: str, output: str) -> None:
    """Import the VCF release of a population catalogue into the table used by the rare-variant filter."""
    catalogues.import_population_catalogue(
        _read_vcfs(spark, vcfs), _load_genome(spark, genome), output
    )


@command
def manifest(
    spark: SparkSession, prefix: str, output: str, min_samples: int = 1
) -> None:
    """Write a manifest of all gVCFs under a folder."""
    intake.cohort_manifest(list_files(spark, prefix), prefix, output, min_samples)


@command
def sample_qc(
    spark: SparkSession,
    reads: str,
    gvcf_records: str,
    output: str,
    min_coverage: float = QcThresholds.min_coverage,
    min_mapping_rate: float = QcThresholds.min_mapping_rate,
    min_tstv: float = QcThresholds.min_tstv,
    max_tstv: float = QcThresholds.max_tstv,
) -> None:
    """Compute QC metrics, check them against the thresholds and write one report per sample."""
    intake.sample_qc(
        _table(spark, reads, schemas.ALIGNMENTS_SCHEMA),
        _table(spark, gvcf_records, schemas.GVCF_RECORDS_SCHEMA),
        output,
        QcThresholds(min_coverage, min_mapping_rate, min_tstv, max_tstv),
    )


@command
def cohort_qc(
    spark: SparkSession,
    reports: str,
    gvcf_prefix: str,
    manifest_output: str,
    report_output: str,
) -> None:
    """Aggregate the QC reports under a folder into a cohort report and a manifest of passing samples."""
    result = intake.cohort_qc(
        read_qc_reports(spark, reports), gvcf_prefix, manifest_output, report_output
    )
    result.summary.show(vertical=True)
    result.failures.show()


@command
def genotype(
    spark: SparkSession,
    gvcf_records: str,
    known_variants: str,
    output: str,
    cohort: str | None = None,
    hard_filter: bool = False,
    manifest: str | None = None,
) -> None:
    """Joint-genotype one cohort or all, filtering sites by learned scores unless --hard-filter is given.

    GVCF_RECORDS is a table, of which --manifest picks the samples; or itself a .tsv manifest, whose files are read.
    """
    if gvcf_records.endswith(".tsv"):
        records_df = intake.load_listed_gvcfs(spark, gvcf_records, f"{output}/records")
        manifest = manifest or gvcf_records
    else:
        records_df = _table(spark, gvcf_records, schemas.GVCF_RECORDS_SCHEMA)
    known_variants_df = _table(spark, known_variants, schemas.KNOWN_VARIANTS_SCHEMA)
    run_joint_genotyping(
        records_df,
        known_variants_df,
        output,
        cohort,
        not hard_filter,
        manifest=manifest,
    )


@command
def check_families(spark: SparkSession, vcfs: str, pedigree: str, output: str) -> None:
    """Report Mendelian violations in joint-called VCFs and the violation rate per trio."""
    call_set = CallSet.from_vcfs(_read_vcfs(spark, vcfs))
    families.check_families(
        call_set, _table(spark, pedigree, schemas.PEDIGREE_SCHEMA), output
    ).report.show()


@command
def de_novo(
    spark: SparkSession, gvcf_records: str, pedigree: str, data_dir: str, output: str
) -> None:
    """Find rare de novo variants in trios, using the genome and catalogues in DATA_DIR."""
    tables = InputTables(spark, data_dir)
    families.de_novo_rare_variants(
        _table(spark, gvcf_records, schemas.GVCF_RECORDS_SCHEMA),
        _table(spark, pedigree, schemas.PEDIGREE_SCHEMA),
        Genome.from_tiles(tables["genome_tiles"]),
        tables["population_freqs"],
        tables["transcripts"],
        output,
    )


@command
def validate(spark: SparkSession, vcfs: str, output: str) -> None:
    """Validate VCFs, reporting malformed lines and empty files."""
    aggregate_by(
        normalization.validate_vcfs(_read_vcfs(spark, vcfs), output),
        ["reason"],
        n="count(*)",
    ).show()


@command
def gather(spark: SparkSession, shards: str, output: str) -> None:
    """Concatenate VCF shards, in one subfolder per cohort, into one call set per cohort."""
    normalization.gather_shards(_read_vcfs(spark, shards), output)


@command
def normalize(spark: SparkSession, vcfs: str, genome: str, output: str) -> None:
    """Split and left-align cohort VCFs."""
    normalization.normalize_cohort(
        _read_vcfs(spark, vcfs), _load_genome(spark, genome), output
    )


@command
def normalize_gvcfs(
    spark: SparkSession, gvcf_records: str, genome: str, output: str
) -> None:
    """Split and left-align single-sample gVCFs."""
    records_df = _table(spark, gvcf_records, schemas.GVCF_RECORDS_SCHEMA)
    normalization.normalize_sample_gvcfs(
        records_df, _load_genome(spark, genome), output
    )


@command
def import_vcfs(spark: SparkSession, vcfs: str, genome: str, store: str) -> None:
    """Import calls from cohort VCFs into a variant store, skipping files that were already imported."""
    variant_store.import_genotypes(
        _read_vcfs(spark, vcfs), _load_genome(spark, genome), store
    )


@command
def upsert(
    spark: SparkSession, genotypes: str, store: str, sample_groups: int = 1
) -> None:
    """Upsert a table of calls into a store, keeping only the latest call per variant and sample."""
    variant_store.LatestCallStore(spark, store, sample_groups).upsert(
        _table(spark, genotypes, schemas.GENOTYPES_SCHEMA)
    )


@command
def update_summary(
    spark: SparkSession,
    genotypes: str,
    load_id: str,
    output: str,
    min_lad: int = MIN_LAD,
) -> None:
    """Incrementally update a variant summary with a batch of calls, unless LOAD_ID was already applied."""
    variant_store.IncrementalSummary(spark, output, min_lad).apply(
        _table(spark, genotypes, schemas.CALLS_SCHEMA), load_id
    )


@command
def rare_tables(
    spark: SparkSession,
    data_dir: str,
    output: str,
    min_lad: int = MIN_LAD,
    max_af: float = MAX_AF,
) -> None:
    """Build the summary, rare and annotated tables, skipping any that are up to date."""
    tables = RareVariantTables(spark, output, min_lad, max_af)
    tables.refresh(InputTables(spark, data_dir))
    tables.row_counts().show()


@command
def annotate(
    spark: SparkSession,
    vcfs: str,
    data_dir: str,
    output: str,
    assembly: str = "GRCh38",
    genome: str | None = None,
) -> None:
    """Annotate VCF sites using the gene models and catalogues in DATA_DIR. --genome adds complex HGVS names."""
    tables = InputTables(spark, data_dir)
    sources = AnnotationSources(
        tables["transcripts"],
        tables["population_freqs"],
        tables["known_variants"],
        _load_genome(spark, genome) if genome else None,
        assembly,
    )
    sites_df = aggregate_by(
        split_alts(_read_vcfs(spark, vcfs).records()), schemas.VARIANT_KEY, id="min(id)"
    )
    annotation.annotate_sites(sites_df, sources, output)


@command
def store_annotations(spark: SparkSession, annotations: str, store: str) -> None:
    """Merge a table of annotations into an annotation store, replacing re-annotated variants."""
    annotation.AnnotationStore(spark, store).merge(
        _table(spark, annotations, schemas.ANNOTATIONS_SCHEMA)
    )


@command
def lookup(
    spark: SparkSession, store: str, positions: str, output: str | None = None
) -> None:
    """Look up stored annotations at CONTIG:POSITION, or at every position in a .pos file or folder of .pos files."""
    annotation_store = annotation.AnnotationStore(spark, store)
    contig, _, position = positions.rpartition(":")
    if contig and position.isdigit():
        _publish_or_show(annotation_store.at(contig, int(position)), output)
    else:
        positions_df = read_regions(spark, positions).selectExpr(
            "chr AS chrom", "start_pos AS pos"
        )
        _publish_or_show(annotation_store.at_positions(positions_df), output)


@command
def benchmark(
    spark: SparkSession,
    calls: str,
    genome: str,
    regions: str,
    output: str,
    truth: str | None = None,
) -> None:
    """Benchmark callers within BED regions against the --truth table or, by default, the caller named 'truth'."""
    calls_df = _table(spark, calls, schemas.BENCHMARK_CALLS_SCHEMA)
    if truth:
        calls_df = union_by_name(
            calls_df,
            with_columns(
                _table(spark, truth, schemas.BENCHMARK_CALLS_SCHEMA),
                caller=literal(TRUTH_CALLER),
            ),
        )
    caller_benchmark(
        calls_df, _load_genome(spark, genome), read_regions(spark, regions), output
    ).show()


@command
def benchmark_files(
    spark: SparkSession, vcfs: str, truth: str, genome: str, regions: str, output: str
) -> None:
    """Benchmark VCFs, given as CALLER=VCF,CALLER=VCF, against the TRUTH VCFs within BED regions, per sample."""
    confident_regions_df = read_regions(spark, regions)
    benchmark_vcfs(
        _parse_named_paths(vcfs),
        truth.split(","),
        _load_genome(spark, genome),
        confident_regions_df,
        output,
    ).show()


@command
def run(
    spark: SparkSession,
    data_dir: str,
    output: str,
    hard_filter: bool = False,
    min_samples: int = MIN_COHORT_FILES,
    manifest: str | None = None,
) -> None:
    """Run or resume the pipeline from gVCF records to the warehouse table, for all samples or those in --manifest."""
    pipeline = GvcfsToWarehouse(
        InputTables(spark, data_dir),
        output,
        not hard_filter,
        min_samples,
        manifest=manifest,
    )
    for stage, n_rows in pipeline.run().items():
        print(f"{stage}\t{n_rows}")


@command
def follow_imports(
    spark: SparkSession,
    inbox: str,
    data_dir: str,
    output: str,
    keep_running: bool = False,
) -> None:
    """Stream Parquet files of calls from INBOX to update OUTPUT/summary and OUTPUT/alerts."""
    tables = InputTables(spark, data_dir)
    calls_df = read_parquet_stream(spark, inbox, schemas.GENOTYPES_SCHEMA)
    lookup_dfs = tables["population_freqs"], tables["annotations"]
    await_all(
        VariantSummaryStream(spark, f"{output}/summary").start(calls_df, keep_running),
        CarrierAlertStream(spark, f"{output}/alerts").start(
            calls_df, *lookup_dfs, keep_running
        ),
    )


@command
def follow_storage(
    spark: SparkSession, inbox: str, output: str, keep_running: bool = False
) -> None:
    """Stream Parquet files of storage listings from INBOX to update OUTPUT/qc and OUTPUT/arrivals."""
    files_df = read_parquet_stream(spark, inbox, schemas.STORED_FILES_SCHEMA)
    await_all(
        QcManifestStream(spark, f"{output}/qc").start(files_df, keep_running),
        GvcfArrivalStream(spark, f"{output}/arrivals").start(files_df, keep_running),
    )


@command
def queries(_spark: SparkSession) -> None:
    """List the built-in queries."""
    for name, function in QUERIES.items():
        print(f"{name}: {function.__doc__}")


@command
def query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> None:
    """Run a built-in query and show its first rows, or publish the full result as a table with --output."""
    if name not in QUERIES:
        raise MissingInputError(
            f"no query named {name}; the command 'queries' lists them"
        )
    _publish_or_show(QUERIES[name](spark, data_dir), output)


@command
def superseded(spark: SparkSession, output: str) -> None:
    """List the superseded versions of a published output, which can be deleted."""
    for path in VersionedFolder(spark, output).superseded():
        print(path)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="varloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            option = "--" + parameter.name.replace("_", "-")
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, metavar=parameter.name.upper())
            elif parameter.annotation is bool:
                subparser.add_argument(option, action="store_true")
            else:
                arg_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
                subparser.add_argument(
                    option,
                    type=arg_type,
                    default=parameter.default,
                    help="default: %(default)s",
                )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("varloom").setLevel(logging.INFO)
    try:
        COMMANDS[args.pop("command")](build_session(), **args)
    except VarloomError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0
