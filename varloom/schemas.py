"""Table schemas, as ordered mappings from column name to Spark type. Positions are 1-based and inclusive."""

Schema = dict[str, str]


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def columns(data_type: str, *names: str) -> Schema:
    """Build a schema in which all the named columns have the same data type."""
    return dict.fromkeys(names, data_type)


ANCESTRIES = ("afr", "amr", "eas", "nfe", "sas")

VARIANT_SCHEMA = {"chr": "string", "pos": "bigint", "ref": "string", "alt": "string"}
VARIANT_KEY = list(VARIANT_SCHEMA)
ANNOTATION_KEY = ["chrom", "pos", "ref", "alt"]
SITE_KEY = ["cohort", "chr", "pos"]
LINE_KEY = ["path", "line_no"]

SAMPLES_SCHEMA = {
    **columns("string", "sample_id", "patient_id", "population", "assay"),
    "call_date": "date",
}

FILE_LISTING_SCHEMA = {
    "path": "string",
    "size_bytes": "bigint",
    "modified_at": "timestamp_ntz",
}

STORED_FILES_SCHEMA = {**FILE_LISTING_SCHEMA, "body": "string"}

TEXT_LINES_SCHEMA = {"path": "string", "line_no": "bigint", "line": "string"}

REJECTED_LINES_SCHEMA = {
    "path": "string",
    "line_no": "bigint",
    "reason": "string",
    "line": "string",
}

ALIGNMENTS_SCHEMA = {
    "sample_id": "string",
    "qname": "string",
    "flag": "int",
    "chr": "string",
    "pos": "bigint",
    "mapq": "int",
    "cigar": "string",
    "tlen": "bigint",
    "read_length": "int",
    "nm": "int",
}

GVCF_RECORDS_SCHEMA = {
    **columns("string", "sample_id", "cohort", "chr"),
    **columns("bigint", "pos", "end_pos"),
    "ref": "string",
    "alts": "array<string>",
    "qual": "double",
    "gt": "string",
    "ad": "array<int>",
    **columns("int", "dp", "gq"),
    **columns("array<int>", "pl", "sb"),
    **columns("double", "mq", "mq_rank_sum", "read_pos_rank_sum"),
}

CALLS_SCHEMA = {
    **VARIANT_SCHEMA,
    **columns("string", "filter", "sample_id", "gt"),
    "ad": "array<int>",
    **columns("int", "dp", "gq", "lad"),
}

GENOTYPES_SCHEMA = {
    **CALLS_SCHEMA,
    "import_id": "bigint",
    "imported_at": "timestamp_ntz",
}

POPULATION_FREQS_SCHEMA = {
    **VARIANT_SCHEMA,
    **columns("double", "af_joint", *(f"af_{ancestry}" for ancestry in ANCESTRIES)),
    **columns("bigint", "ac", "an", "nhomalt"),
}

# Per-transcript annotation fields, in the order they appear in the CSQ field.
EFFECTS_SCHEMA = {
    **columns(
        "string",
        "consequence",
        "symbol",
        "gene",
        "feature",
        "biotype",
        "exon",
        "intron",
        "hgvsc",
        "hgvsp",
    ),
    **columns(
        "string",
        "cdna_position",
        "cds_position",
        "protein_position",
        "amino_acids",
        "codons",
    ),
    **columns(
        "double",
        "gnomad_af",
        *(f"gnomad_{ancestry}_af" for ancestry in ANCESTRIES),
        "max_af",
    ),
    "clin_sig": "string",
    **columns("double", "cadd_phred", "revel"),
    **columns("string", "polyphen", "sift"),
}

ANNOTATIONS_SCHEMA = {
    "chrom": "string",
    "pos": "bigint",
    **columns("string", "id", "ref", "alt"),
    **EFFECTS_SCHEMA,
}

KNOWN_VARIANTS_SCHEMA = {
    "resource": "string",
    **VARIANT_SCHEMA,
    **columns("string", "id", "significance", "condition_name", "transcript_id"),
    **columns("double", "cadd_phred", "revel"),
    **columns("string", "polyphen", "sift"),
}

GENOME_TILES_SCHEMA = {
    "chr": "string",
    "tile": "bigint",
    "start_pos": "bigint",
    "seq": "string",
}

TRANSCRIPTS_SCHEMA = {
    **columns("string", "transcript_id", "gene_id", "symbol", "biotype", "chr"),
    **columns("bigint", "start_pos", "end_pos"),
    "strand": "int",
    **columns("bigint", "cds_start", "cds_end"),
    "cds_seq": "string",
    "canonical": "boolean",
    "exons": "array<struct<start_pos: bigint, end_pos: bigint>>",
}

BENCHMARK_CALLS_SCHEMA = {
    **columns("string", "caller", "sample_id"),
    **VARIANT_SCHEMA,
    "gt": "string",
}

PEDIGREE_SCHEMA = columns("string", "sample_id", "mother", "father", "sex")

MANIFEST_SCHEMA = columns("string", "sample_id", "gvcf", "gvcf_index")

SAMPLE_QC_SCHEMA = {
    "sample_id": "string",
    **columns("double", "mean_coverage", "mapping_rate", "tstv_ratio"),
    "n_variants": "bigint",
    "qc_status": "boolean",
    "fail_reasons": "string",
}

SITE_CALLS_SCHEMA = {
    **columns("string", "cohort", "chr"),
    "pos": "bigint",
    "ref": "string",
    "alts": "array<string>",
    "qual": "double",
    "ac": "array<bigint>",
    **columns("bigint", "an", "n_carriers", "dp"),
}

VARIANT_SUMMARY_SCHEMA = {
    "variant_id": "string",
    **VARIANT_SCHEMA,
    **columns("bigint", "total_samples", "no_of_homs", "no_of_hets"),
    **columns("double", "avg_lad", "avg_dp", "avg_gq"),
    "allele_count": "bigint",
    "cohort_af": "double",
}

_GNOMAD_AF_SCHEMA = columns(
    "double", "gnomad_af_joint", *(f"gnomad_af_{ancestry}" for ancestry in ANCESTRIES)
)

RARE_VARIANTS_SCHEMA = {
    **VARIANT_SUMMARY_SCHEMA,
    **_GNOMAD_AF_SCHEMA,
    **columns("bigint", "gnomad_ac", "gnomad_an", "gnomad_nhomalt"),
    "is_novel": "boolean",
}

ANNOTATED_VARIANTS_SCHEMA = {
    **VARIANT_SUMMARY_SCHEMA,
    **_GNOMAD_AF_SCHEMA,
    "is_novel": "boolean",
    **columns(
        "string",
        "consequence",
        "gene_symbol",
        "gene_id",
        "transcript_id",
        "biotype",
        "hgvsc",
        "hgvsp",
    ),
    **columns("string", "protein_position", "amino_acids"),
    **columns("double", "cadd_phred", "revel"),
    **columns(
        "string", "polyphen", "sift", "clinvar_significance", "consequence_impact"
    ),
}

CLINICAL_VARIANTS_SCHEMA = {
    **ANNOTATED_VARIANTS_SCHEMA,
    **columns(
        "array<string>",
        "clinvar_assertions",
        "clinvar_conditions",
        "gene_phenotypes",
        "gene_inheritance",
    ),
}

CARRIER_VARIANTS_SCHEMA = {
    **CLINICAL_VARIANTS_SCHEMA,
    **columns("string", "sample_id", "zygosity", "patient_id"),
    "call_date": "date",
}
