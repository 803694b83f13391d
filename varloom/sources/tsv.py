"""Read TSV inputs: manifests, annotation tables and gene-disease links."""

from pyspark.sql import DataFrame, SparkSession

from varloom.frames import with_columns
from varloom.schemas import ANNOTATIONS_SCHEMA, MANIFEST_SCHEMA, Schema, columns, to_ddl
from varloom.storage import Location

GENE_LINKS_SCHEMA = columns("string", "gene_symbol", "phenotype", "inheritance")


def _parse_typed_columns(
    lines_df: DataFrame, schema: Schema, null_values: str
) -> DataFrame:
    """Parse unquoted TSV lines into ``schema``. ``null_values`` lists the SQL literals to treat as null."""
    return with_columns(lines_df, fields=r"split(line, '\t')").selectExpr(
        *(
            f"try_cast(IF(get(fields, {idx}) IN ({null_values}), NULL, get(fields, {idx})) AS {data_type}) AS {name}"
            for idx, (name, data_type) in enumerate(schema.items())
        )
    )


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    Location(spark, path).require("manifest")
    return spark.read.csv(
        path, to_ddl(MANIFEST_SCHEMA), sep="\t", escape='"', header=True, multiLine=True
    ).fillna("")


def read_annotation_tsv(
    spark: SparkSession, folder: str, view: str | None = None
) -> DataFrame:
    """Read headerless 31-column annotation TSVs as a typed DataFrame, optionally registered as a temporary ``view``."""
    raw_df = spark.read.text(
        Location(spark, folder).require("annotations").path, recursiveFileLookup=True
    ).toDF("line")
    annotations_df = _parse_typed_columns(raw_df, ANNOTATIONS_SCHEMA, "'', '.'")
    if view:
        annotations_df.createOrReplaceTempView(view)
    return annotations_df


def parse_gene_links(lines_df: DataFrame) -> DataFrame:
    """Parse gene symbol, phenotype and inheritance, skipping comment lines. Empty or missing fields become null."""
    return _parse_typed_columns(
        lines_df.where("NOT startswith(line, '#')"), GENE_LINKS_SCHEMA, "''"
    )
