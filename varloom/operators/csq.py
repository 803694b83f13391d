"""Serialize annotations to the VCF CSQ field, and parse CSQ fields written by any annotator."""

from pyspark.sql import DataFrame

from varloom.frames import with_columns, aggregate_by
from varloom.functions.text import format_fixed_point, sql_literals, parse_double
from varloom.schemas import ANNOTATION_KEY, EFFECTS_SCHEMA
from varloom.sources.vcf import VcfFiles

# Conventional CSQ field names. In lowercase they match the columns of ``EFFECTS_SCHEMA``.
CSQ_LAYOUT = (
    "Consequence|SYMBOL|Gene|Feature|BIOTYPE|EXON|INTRON|HGVSc|HGVSp|cDNA_position|CDS_position|Protein_position|"
    "Amino_acids|Codons|gnomAD_AF|gnomAD_AFR_AF|gnomAD_AMR_AF|gnomAD_EAS_AF|gnomAD_NFE_AF|gnomAD_SAS_AF|MAX_AF|"
    "CLIN_SIG|CADD_PHRED|REVEL|PolyPhen|SIFT"
)
CSQ_HEADER_LINE = f'##INFO=<ID=CSQ,Number=.,Type=String,Description="Effects per transcript. Format: {CSQ_LAYOUT}">'

_DECIMALS = 8


def _packed(name: str, data_type: str) -> str:
    if data_type == "double":
        return f"coalesce({format_fixed_point(name, _DECIMALS)}, '')"
    escaped = rf"replace(replace(translate({name}, ',| \t\r\n', '&&____'), ';', '%3B'), '=', '%3D')"
    return rf"CASE WHEN {name} RLIKE r'[,|;= \t\r\n]' THEN {escaped} ELSE coalesce({name}, '') END"


def pack_csq(annotations: DataFrame) -> DataFrame:
    """Return one row per variant, with its per-transcript entries deduplicated, sorted and concatenated in ``csq``."""
    entry = f"concat_ws('|', {', '.join(_packed(name, data_type) for name, data_type in EFFECTS_SCHEMA.items())})"
    entries = annotations.selectExpr(*ANNOTATION_KEY, "id", f"{entry} AS entry")
    return aggregate_by(
        entries, ANNOTATION_KEY, id="min(id)", entries="sort_array(collect_set(entry))"
    ).selectExpr(
        "chrom",
        "pos",
        "id",
        "ref",
        "alt",
        "BIGINT(size(entries)) AS n_entries",
        "array_join(entries, ',') AS csq",
    )


def split_csq(files: VcfFiles) -> DataFrame:
    """Parse annotated VCFs into the 31-column annotation table, using the CSQ field order in each file's header."""
    header_fields = (
        "transform(csq_fields, field -> replace(lower(field), 'gnomade_', 'gnomad_'))"
    )
    field_indices = f"transform(array({sql_literals(EFFECTS_SCHEMA)}), name -> INT(array_position({header_fields}, name)) - 1)"
    entries = files.records(csq_places=field_indices).selectExpr(
        "chr AS chrom",
        "pos",
        "id",
        "ref",
        "array_join(alts, ',') AS alt",
        "csq_places",
        "explode(split(regexp_extract(info, '(?:^|;)CSQ=([^;]*)'), ',')) AS entry",
    )
    fields = with_columns(entries.where("entry <> ''"), fields=r"split(entry, r'\|')")

    def parse_field(index: int, data_type: str) -> str:
        raw_value = f"get(fields, csq_places[{index}])"
        return (
            parse_double(raw_value)
            if data_type == "double"
            else f"IF({raw_value} IN ('', '.'), NULL, {raw_value})"
        )

    effect_columns = (
        f"{parse_field(index, data_type)} AS {name}"
        for index, (name, data_type) in enumerate(EFFECTS_SCHEMA.items())
    )
    return fields.selectExpr("chrom", "pos", "id", "ref", "alt", *effect_columns)
