"""Read genomic regions from BED files and position lists."""

import logging

from pyspark.sql import DataFrame, SparkSession

from varloom.frames import with_columns, materialize_with_metrics
from varloom.functions.text import parse_long, path_segment
from varloom.schemas import LINE_KEY
from varloom.sources.files import TextFiles

log = logging.getLogger(__name__)


def parse_regions(lines_df: DataFrame) -> DataFrame:
    """Parse ``.bed`` and ``.pos`` lines into 1-based inclusive intervals and log the number of rejected lines.

    ``region_set`` is the second segment of the path. Duplicate and overlapping intervals are preserved.
    """
    data_lines_df = lines_df.where(
        "endswith(path, '.bed') OR endswith(path, '.pos')"
    ).where("line <> '' AND NOT line RLIKE '^(?:#|track|browser)'")
    parsed_df = with_columns(
        data_lines_df,
        fields=r"split(line, '\t')",
        first_number=parse_long("get(fields, 1)"),
        region_set=path_segment("path", 2),
        chr="fields[0]",
        start_pos="IF(endswith(path, '.bed'), first_number + 1, first_number)",
        end_pos=f"IF(endswith(path, '.bed'), {parse_long('get(fields, 2)')}, first_number)",
        is_valid="coalesce(chr <> '' AND start_pos >= 1 AND start_pos <= end_pos, false)",
    ).select(*LINE_KEY, "region_set", "chr", "start_pos", "end_pos", "is_valid")
    regions_df, counts = materialize_with_metrics(
        parsed_df, total="count(*)", rejected="count_if(NOT is_valid)"
    )
    level = logging.WARNING if counts["rejected"] else logging.INFO
    log.log(
        level, "rejected %d of %d region lines", counts["rejected"], counts["total"]
    )
    return regions_df.where("is_valid").drop("is_valid")


def read_regions(spark: SparkSession, path: str) -> DataFrame:
    """Read a region file, or all region files under a directory, using ``parse_regions``."""
    return parse_regions(
        TextFiles.below(spark, path, [".bed", ".pos"]).numbered_lines()
    )
