"""Query context that converts the input tables into the forms operators expect."""

from pyspark.sql import DataFrame

from varloom.frames import materialize
from varloom.operators.annotation import select_distinct_sites
from varloom.operators.genome import Genome
from varloom.operators.rare import filter_rare
from varloom.operators.summary import variant_summary
from varloom.schemas import VARIANT_KEY
from varloom.sources import tables
from varloom.sources.files import explode_file_lines
from varloom.sources.qc_reports import parse_qc_reports
from varloom.sources.regions import parse_regions
from varloom.sources.tsv import parse_gene_links
from varloom.sources.vcf import VcfFiles
from varloom.storage import new_scratch_path


class QueryContext(tables.InputTables):
    """Extends ``InputTables`` with parsed file contents and intermediate results common to several queries."""

    def output(self, name: str) -> str:
        """Return a new scratch path for a job's output."""
        return new_scratch_path(self.spark, name)

    def genome(self) -> Genome:
        return Genome.from_tiles(self["genome_tiles"])

    def joint_vcfs(self) -> VcfFiles:
        return VcfFiles(self.under("vcf_lines", tables.JOINT_VCF_PREFIX))

    def annotated_vcfs(self) -> VcfFiles:
        return VcfFiles(self.under("vcf_lines", tables.ANNOTATED_VCF_PREFIX))

    def qc_reports(self) -> DataFrame:
        return parse_qc_reports(self.under("stored_files", tables.QC_PREFIX))

    def regions(self, region_set: str | None = None) -> DataFrame:
        prefix = tables.REGIONS_PREFIX + (f"{region_set}/" if region_set else "")
        return parse_regions(explode_file_lines(self.under("stored_files", prefix)))

    def gene_links(self) -> DataFrame:
        return parse_gene_links(
            explode_file_lines(self.under("stored_files", tables.GENE_DISEASE_PREFIX))
        )

    def sites(self) -> DataFrame:
        """Return the distinct variants in the variant store."""
        return select_distinct_sites(self["genotypes"])

    def counted_variants(self) -> DataFrame:
        """Materialize each variant's ``allele_count``. Omitting ``total_samples`` keeps the shuffle small."""
        return materialize(
            variant_summary(self["genotypes"]).select(
                "variant_id", *VARIANT_KEY, "allele_count"
            )
        )

    def rare_among(self, variants: DataFrame) -> DataFrame:
        return filter_rare(variants, self["population_freqs"])
