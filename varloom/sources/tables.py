"""Read the laboratory's Parquet input tables with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from varloom import schemas
from varloom.frames import union_by_name, aggregate_by
from varloom.functions.text import literal
from varloom.schemas import Schema, to_ddl
from varloom.session import apply_defaults
from varloom.storage import Location

INPUT_SCHEMAS = {
    "samples": schemas.SAMPLES_SCHEMA,
    "stored_files": schemas.STORED_FILES_SCHEMA,
    "alignments": schemas.ALIGNMENTS_SCHEMA,
    "gvcf_records": schemas.GVCF_RECORDS_SCHEMA,
    "vcf_lines": schemas.TEXT_LINES_SCHEMA,
    "genotypes": schemas.GENOTYPES_SCHEMA,
    "population_freqs": schemas.POPULATION_FREQS_SCHEMA,
    "annotations": schemas.ANNOTATIONS_SCHEMA,
    "known_variants": schemas.KNOWN_VARIANTS_SCHEMA,
    "genome_tiles": schemas.GENOME_TILES_SCHEMA,
    "transcripts": schemas.TRANSCRIPTS_SCHEMA,
    "benchmark_calls": schemas.BENCHMARK_CALLS_SCHEMA,
    "pedigree": schemas.PEDIGREE_SCHEMA,
    "family_gvcf_records": schemas.GVCF_RECORDS_SCHEMA,
}

# Path prefix for each file type in ``stored_files`` and ``vcf_lines``.
GVCF_PREFIX = "gvcfs/"
QC_PREFIX = "qc/"
REGIONS_PREFIX = "regions/"
GENE_DISEASE_PREFIX = "gene_disease/"
JOINT_VCF_PREFIX = "joint/"
ANNOTATED_VCF_PREFIX = "annotated/"


def read_table(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read a Parquet file or directory with all columns, including partition columns, in schema order."""
    Location(spark, path).require("table")
    return spark.read.schema(to_ddl(schema)).parquet(path).selectExpr(*schema)


class InputTables:
    """Reader for a directory of ``INPUT_SCHEMAS`` tables stored as ``{name}.parquet``. Unused tables may be absent."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = apply_defaults(spark)
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name), INPUT_SCHEMAS[name])

    def under(self, name: str, prefix: str) -> DataFrame:
        """Return the rows of ``stored_files`` or ``vcf_lines`` whose path starts with ``prefix``."""
        return self[name].where(f"startswith(path, {literal(prefix)})")

    def fingerprints(self, *names: str) -> dict[str, int]:
        """Compute a hash per table for change detection, using only file paths, sizes and modification times."""

        def hash_file_metadata(name: str) -> DataFrame:
            path = Location(self.spark, self.path(name)).require("table").path
            files_df = (
                self.spark.read.format("binaryFile")
                .option("recursiveFileLookup", True)
                .load(path)
            )
            return files_df.selectExpr(
                f"{literal(name)} AS name",
                "xxhash64(path, length, modificationTime) AS stamp",
            )

        hashes_df = aggregate_by(
            union_by_name(*map(hash_file_metadata, names)),
            ["name"],
            stamp="bit_xor(stamp)",
        )
        return dict.fromkeys(names, 0) | dict(hashes_df.collect())
