"""Look up reference genome sequence by interval."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from varloom.frames import (
    with_columns,
    with_columns_no_pushdown,
    union_by_name,
    aggregate_by,
)
from varloom.operators.joins import skew_join

# Placeholder for positions that are missing from the genome.
MISSING_BASE = " "


@dataclass(frozen=True)
class Genome:
    """A reference genome split into tiles (``chr``, ``tile``, ``start_pos``, ``seq``) of ``tile_size`` bases.

    Lookups join on the tile, so the full genome is never loaded into memory.
    """

    tiles: DataFrame
    tile_size: int

    @classmethod
    def from_tiles(cls, tiles: DataFrame) -> "Genome":
        """Build a genome, inferring the tile size from the table, where tile ``n`` starts at ``n * tile_size + 1``."""
        size_row = (
            tiles.where("tile > 0").selectExpr("(start_pos - 1) DIV tile").first()
        )
        size_row = size_row or tiles.selectExpr("greatest(max(length(seq)), 1)").first()
        return cls(tiles, size_row[0])

    def fetch(self, df: DataFrame, start: str, end: str) -> DataFrame:
        """Add ``bases``: the uppercase sequence on ``chr`` from ``start`` to ``end``, which are SQL expressions.

        Missing positions are padded with ``MISSING_BASE``, so the result always has the full length. Rows in ``df``
        must be distinct. Only the few intervals that cross a tile boundary need a second shuffle, to concatenate their
        segments.
        """
        size = self.tile_size

        def tile_index_sql(position: str) -> str:
            return f"({position} - 1 - pmod({position} - 1, {size})) DIV {size}"

        # Block predicate pushdown below these columns, so both branches reuse the shuffle that deduplicated the rows.
        intervals = with_columns_no_pushdown(df, _first=start, _last=end)
        start_tile = tile_index_sql("_first")
        end_tile = tile_index_sql("_last")
        single_tile = self._pieces(
            with_columns(intervals.where(f"{start_tile} = {end_tile}"), tile=start_tile)
        )
        multi_tile = intervals.where(f"{start_tile} <> {end_tile}").selectExpr(
            "*", f"explode(sequence({start_tile}, {end_tile})) AS tile"
        )
        sorted_segments = "sort_array(collect_list(struct(tile, bases))).bases"
        concatenated = aggregate_by(
            self._pieces(multi_tile),
            df.columns,
            bases=f"array_join({sorted_segments}, '')",
        )
        return union_by_name(single_tile.select(*df.columns, "bases"), concatenated)

    def _pieces(self, intervals: DataFrame) -> DataFrame:
        """Add ``bases``: the segment of the interval from ``_first`` to ``_last`` that falls within ``tile``."""
        size = self.tile_size
        tiles = self.tiles.selectExpr(
            "chr", "tile", "start_pos AS _tile_start", "seq AS _tile_seq"
        )
        return with_columns(
            intervals.join(tiles, ["chr", "tile"], "left"),
            _from=f"greatest(_first, tile * {size} + 1)",
            _length=f"INT(least(_last, (tile + 1) * {size}) - _from + 1)",
            _lead="INT(least(greatest(_tile_start - _from, 0), _length))",
            _found="upper(substring(_tile_seq, INT(_from + _lead - _tile_start + 1), _length - _lead))",
            bases=f"rpad(concat(repeat('{MISSING_BASE}', _lead), coalesce(_found, '')), _length, '{MISSING_BASE}')",
        )

    def mirrored(self) -> "Genome":
        """Return the genome reversed (not complemented), mapping position ``p`` to ``1 - p``."""
        tiles = self.tiles.selectExpr(
            "chr",
            "-tile - 1 AS tile",
            "2 - start_pos - length(seq) AS start_pos",
            "reverse(seq) AS seq",
        )
        return Genome(tiles, self.tile_size)


def check_reference(records: DataFrame, genome: Genome) -> DataFrame:
    """Return records whose REF fails validation against the genome, with ``problem`` and, for mismatches, ``genome_ref``."""
    fetched = genome.fetch(
        records.select("chr", "pos", "ref").distinct(), "pos", "pos + length(ref) - 1"
    )
    contigs = with_columns(genome.tiles.select("chr").distinct(), is_known="true")
    mismatches = with_columns(
        skew_join(fetched.where("bases <> ref"), contigs, ["chr"], "left"),
        problem=f"""CASE
            WHEN is_known IS NULL THEN 'unknown_contig'
            WHEN contains(bases, '{MISSING_BASE}') THEN 'out_of_range'
            ELSE 'ref_mismatch'
        END""",
        genome_ref="IF(problem = 'ref_mismatch', bases, NULL)",
    )
    return skew_join(
        records, mismatches.drop("bases", "is_known"), ["chr", "pos", "ref"]
    )
