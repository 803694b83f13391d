"""End-to-end pipeline from per-sample gVCFs to the exported table of rare variants per patient."""

from collections.abc import Callable
from typing import Any, NamedTuple

from pyspark.sql import DataFrame

from varloom.operators.annotation import AnnotationSources
from varloom.operators.genome import Genome
from varloom.operators.normalization import genotype_rows
from varloom.operators.rare import MAX_AF
from varloom.operators.summary import MIN_LAD
from varloom.plans.annotation import annotate_sites
from varloom.plans.intake import cohort_manifest
from varloom.plans.joint_genotyping import run_joint_genotyping
from varloom.plans.normalization import normalize_cohort
from varloom.plans.rare_variants import RareVariantTables, rare_sites_vcf
from varloom.plans.stages import build_if_stale
from varloom.schemas import CALLS_SCHEMA
from varloom.sinks.tables import Table, variant_table
from varloom.sinks.tsv import write_tsv
from varloom.sinks.versions import Version, VersionedFolder
from varloom.sources.files import explode_file_lines
from varloom.sources.tables import GENE_DISEASE_PREFIX, GVCF_PREFIX, InputTables
from varloom.sources.tsv import parse_gene_links, read_manifest
from varloom.sources.vcf import VcfFiles, read_sites

MIN_COHORT_FILES = 10

_MANIFEST_FILE = "manifest.tsv"


class Stage(NamedTuple):
    """A pipeline stage: its output path, build function, upstream stages, input tables and settings."""

    root: str
    build: Callable[[], Any]
    after: tuple[str, ...] = ()
    reads: tuple[str, ...] = ()
    setting: Any = None


class GvcfsToWarehouse:
    """Pipeline that runs each stage on its upstream outputs. A restart skips the stages that are still up to date.

    Processes the samples in the ``manifest`` file if given (such as the one from QC), otherwise all samples with a gVCF.
    """

    def __init__(
        self,
        inputs: InputTables,
        output: str,
        use_vqsr: bool = True,
        min_samples: int = MIN_COHORT_FILES,
        min_lad: int = MIN_LAD,
        max_af: float = MAX_AF,
        manifest: str | None = None,
    ):
        self._spark = inputs.spark
        self._inputs = inputs
        self._output = output
        self._use_vqsr = use_vqsr
        self._min_samples = min_samples
        self._manifest = manifest
        self._store = variant_table(
            self._spark, f"{output}/variant_store", CALLS_SCHEMA, repartition=False
        )
        self._tables = RareVariantTables(self._spark, output, min_lad, max_af)
        self._done: dict[str, Version] = {}

    def _stages(self) -> dict[str, Stage]:
        output = self._output
        inputs = self._inputs
        tables = self._tables
        return {
            "manifest": self._manifest_stage(),
            "joint_vcf": Stage(
                f"{output}/joint/vcf",
                self._genotype,
                ("manifest",),
                ("gvcf_records", "known_variants"),
                self._use_vqsr,
            ),
            "normalized_vcf": Stage(
                f"{output}/normalized/vcf",
                self._normalize,
                ("joint_vcf",),
                ("genome_tiles",),
            ),
            "variant_store": Stage(self._store.root, self._import, ("normalized_vcf",)),
            "variant_summary": Stage(
                tables.summary.root,
                lambda: tables.build_summary(self._store.read()),
                ("variant_store",),
                setting=tables.min_lad,
            ),
            "rare_variants": Stage(
                tables.rare.root,
                lambda: tables.build_rare(inputs["population_freqs"]),
                ("variant_summary",),
                ("population_freqs",),
                tables.max_af,
            ),
            "sites_vcf": Stage(
                f"{output}/sites",
                self._extract_sites,
                ("normalized_vcf", "rare_variants"),
            ),
            "annotations": Stage(
                f"{output}/annotation/table",
                self._annotate,
                ("sites_vcf",),
                ("transcripts", "population_freqs", "known_variants"),
            ),
            "annotated": Stage(
                tables.annotated.root,
                lambda: tables.build_annotated(
                    Table.open(self._spark, self._done["annotations"].root).read()
                ),
                ("rare_variants", "annotations"),
            ),
            "clinical": Stage(
                tables.clinical.root,
                self._add_clinical,
                ("annotated",),
                ("known_variants", "stored_files"),
            ),
            "export": Stage(
                tables.export.root,
                lambda: tables.build_export(self._store.read(), inputs["samples"]),
                ("clinical", "variant_store"),
                ("samples",),
            ),
        }

    def run(self, through: str = "export") -> dict[str, int]:
        """Run the stages up to and including ``through``, and return each stage's output row count."""
        stages = self._stages()
        stage_names = list(stages)[: list(stages).index(through) + 1]
        fingerprints = self._inputs.fingerprints(
            *{table for name in stage_names for table in stages[name].reads}
        )
        for name in stage_names:
            stage = stages[name]
            dependencies = [self._done[upstream] for upstream in stage.after] + [
                fingerprints[table] for table in stage.reads
            ]
            self._done[name] = build_if_stale(
                self._spark, stage.root, stage.build, *dependencies, stage.setting
            )
        return {name: self._done[name].record["rows"] for name in stage_names}

    def exported(self) -> DataFrame:
        return self._tables.export.read()

    def _manifest_stage(self) -> Stage:
        root = f"{self._output}/manifest"

        def publish_manifest(write_fn: Callable[[str], int]) -> None:
            with VersionedFolder(self._spark, root).publish() as version:
                version.record["rows"] = write_fn(f"{version.path}/{_MANIFEST_FILE}")

        def write_gvcf_manifest(path: str) -> int:
            return cohort_manifest(
                self._inputs["stored_files"], GVCF_PREFIX, path, self._min_samples
            ).count()

        if self._manifest is None:
            return Stage(
                root,
                lambda: publish_manifest(write_gvcf_manifest),
                (),
                ("stored_files",),
                self._min_samples,
            )
        manifest_df = read_manifest(self._spark, self._manifest).distinct()
        digest = manifest_df.selectExpr("bit_xor(xxhash64(*))").first()[0]
        return Stage(
            root,
            lambda: publish_manifest(
                lambda path: write_tsv(manifest_df, path, manifest_df.columns)
            ),
            setting=digest,
        )

    def _genotype(self) -> None:
        records = self._inputs["gvcf_records"]
        known_variants = self._inputs["known_variants"]
        manifest_path = f"{self._done['manifest'].path}/{_MANIFEST_FILE}"
        run_joint_genotyping(
            records,
            known_variants,
            f"{self._output}/joint",
            use_vqsr=self._use_vqsr,
            manifest=manifest_path,
        )

    def _normalize(self) -> None:
        call_sets = VcfFiles.read_parts(self._spark, self._done["joint_vcf"].path)
        normalize_cohort(
            call_sets,
            Genome.from_tiles(self._inputs["genome_tiles"]),
            f"{self._output}/normalized",
        )

    def _import(self) -> None:
        normalized_vcfs = VcfFiles.read_parts(
            self._spark, self._done["normalized_vcf"].path
        )
        self._store.replace(genotype_rows(normalized_vcfs, genome=None))

    def _extract_sites(self) -> None:
        sites = read_sites(self._spark, self._done["normalized_vcf"].path)
        rare_sites_vcf(sites, self._tables.rare.read(), f"{self._output}/sites")

    def _annotate(self) -> None:
        inputs = self._inputs
        sources = AnnotationSources(
            inputs["transcripts"], inputs["population_freqs"], inputs["known_variants"]
        )
        annotate_sites(
            read_sites(self._spark, self._done["sites_vcf"].path),
            sources,
            f"{self._output}/annotation",
        )

    def _add_clinical(self) -> None:
        gene_links = parse_gene_links(
            explode_file_lines(self._inputs.under("stored_files", GENE_DISEASE_PREFIX))
        )
        self._tables.build_clinical(self._inputs["known_variants"], gene_links)
