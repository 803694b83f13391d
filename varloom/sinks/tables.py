"""Partitioned, sorted Parquet tables with atomic updates."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession

from varloom.errors import InvalidInputError, OutputCheckError
from varloom.frames import (
    with_columns,
    empty,
    repartition_by_salted_range,
    to_named_columns,
)
from varloom.functions.text import is_one_of, literal
from varloom.schemas import VARIANT_KEY, Schema, to_ddl
from varloom.sinks.versions import Version, VersionedFolder
from varloom.storage import Location

# Tables that are updated in place are partitioned into 10-megabase regions within each contig.
REGION_SIZE_BASES = 10_000_000
REGION_EXPR = f"pos DIV {REGION_SIZE_BASES}"


class Table:
    """A Parquet table in a ``VersionedFolder``, partitioned by ``partition_by`` and sorted by ``order_by``.

    Rows are range-partitioned on all those columns, so a large partition is written by many tasks and each file covers
    a narrow range for data skipping via Parquet statistics. Disable ``repartition`` if the input already is.

    A version's commit marker lists the table's folders. They may belong to earlier versions, so an update writes only
    what it changes. Reading ``root`` as plain Parquet returns the same rows, with an extra ``version`` column.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: Schema,
        partition_by: Sequence[str] = (),
        order_by: Sequence[str] = (),
        repartition: bool = True,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.versions = VersionedFolder(spark, root)
        self.schema = schema
        self.partition_by = list(partition_by)
        self.order_by = list(order_by)
        self._repartition = repartition

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> "Table":
        """Open a published table using its stored schema, partitioning and sort order."""
        return cls(
            spark, root, **VersionedFolder(spark, root).current().record["definition"]
        )

    def read(self) -> DataFrame:
        """Read the current version. Fails if the table has no committed version."""
        return self._scan(self.versions.current().record["folders"])

    def read_or_empty(self) -> DataFrame:
        return self._scan(self._recorded("folders"))

    def read_partitions_of(self, df: DataFrame) -> DataFrame:
        """Read the current rows of the partitions present in ``df``, pruning all other partitions.

        Only partition names are collected to the driver, one per folder, comparable to what the commit marker stores.
        """
        if not (folders := self._recorded("folders")):
            return self._scan(folders)
        partition_expr = f"concat_ws('/', {', '.join(self.partition_by)})"
        partitions = [
            name for (name,) in df.selectExpr(partition_expr).distinct().collect()
        ]
        return (
            self._scan(folders).where(is_one_of(partition_expr, partitions))
            if partitions
            else self._scan([])
        )

    def loads(self) -> list[str]:
        """Return the IDs of the loads committed to the table."""
        return self._recorded("loads")

    def replace(self, df: DataFrame, expected_rows: int | None = None) -> DataFrame:
        """Overwrite the table with ``df`` and return the written rows."""
        with self.versions.publish() as version:
            folders = self._write(version, df)
            if expected_rows not in (None, version.record["rows"]):
                raise OutputCheckError(
                    f"{version.path} has {version.record['rows']} rows, not {expected_rows}"
                )
            version.record.update(folders=folders, loads=[])
        return self._scan(folders)

    def append(self, df: DataFrame, load_id: str) -> DataFrame | None:
        """Append ``df`` and return the written rows. Skip it and return None if ``load_id`` is already committed."""
        existing_folders = self._recorded("folders")
        load_ids = self.loads()
        if load_id in load_ids:
            return None
        with self.versions.publish() as version:
            new_folders = self._write(version, df)
            version.record.update(
                folders=existing_folders + new_folders, loads=[*load_ids, load_id]
            )
        return self._scan(new_folders)

    def replace_partitions(self, df: DataFrame, load_id: str | None = None) -> None:
        """Overwrite the partitions present in ``df``, unless ``load_id`` is already committed."""
        existing_folders = self._recorded("folders")
        load_ids = self.loads()
        if load_id in load_ids:
            return
        with self.versions.publish() as version:
            new_folders = self._write(version, df)
            updated_partitions = set(
                self._partitions(version.path) if existing_folders else []
            )
            replaced, retained = [], []
            for folder in self._partition_folders(existing_folders):
                (
                    replaced
                    if folder.partition("/")[2] in updated_partitions
                    else retained
                ).append(folder)
            version.record.update(
                folders=retained + new_folders,
                replaced=replaced,
                loads=load_ids + [load_id] * bool(load_id),
            )

    def _recorded(self, key: str) -> list[str]:
        version = self.versions.latest()
        if version is None:
            return []
        if (
            stored_partition_by := version.record["definition"]["partition_by"]
        ) != self.partition_by:
            raise InvalidInputError(
                f"{self.root} is partitioned by {stored_partition_by}, not by {self.partition_by}"
            )
        return version.record[key]

    def _partitions(self, path: str) -> list[str]:
        return Location(self.spark, path).matches(
            "/".join(f"{name}=*" for name in self.partition_by)
        )

    def _partition_folders(self, folders: list[str]) -> list[str]:
        """Expand each version-level folder in ``folders`` into its partition folders."""
        expanded = [folder for folder in folders if "/" in folder]
        for version in (folder for folder in folders if "/" not in folder):
            expanded += [
                f"{version}/{partition}"
                for partition in self._partitions(f"{self.root}/{version}")
            ]
        return expanded

    def _write(self, version: Version, df: DataFrame) -> list[str]:
        sort_columns = [*self.partition_by, *self.order_by]
        df = df.selectExpr(
            *(
                f"CAST(`{name}` AS {dtype}) AS `{name}`"
                for name, dtype in self.schema.items()
            )
        )
        if sort_columns and self._repartition:
            df = repartition_by_salted_range(df, *sort_columns)
        observation = Observation()
        df = df.observe(observation, *to_named_columns(rows="count(*)"))
        if sort_columns:
            df = df.sortWithinPartitions(*sort_columns)
        df.write.partitionBy(*self.partition_by).parquet(version.path)
        definition = {
            "schema": self.schema,
            "partition_by": self.partition_by,
            "order_by": self.order_by,
        }
        version.record.update(rows=observation.get["rows"], definition=definition)
        return [version.name] if version.record["rows"] else []

    def _scan(self, folders: list[str]) -> DataFrame:
        if not folders:
            return empty(self.spark, self.schema)
        reader = self.spark.read.schema(to_ddl(self.schema)).option(
            "basePath", self.root
        )
        # Partition paths do not distinguish empty strings from null, and contigs and cohorts are never null.
        non_null_columns = {
            name for name in self.partition_by if self.schema[name] == "string"
        }
        return reader.parquet(
            *(f"{self.root}/{folder}" for folder in folders)
        ).selectExpr(
            *(
                (
                    f"coalesce({name}, '') AS {name}"
                    if name in non_null_columns
                    else f"`{name}`"
                )
                for name in self.schema
            )
        )


def variant_table(
    spark: SparkSession, root: str, schema: Schema, repartition: bool = True
) -> Table:
    """A table partitioned by contig and sorted by position and alleles."""
    return Table(spark, root, schema, ["chr"], VARIANT_KEY[1:], repartition)


def publish(df: DataFrame, root: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Publish ``df`` as an unsorted table with its existing schema, and return the written rows."""
    table = Table(
        df.sparkSession, root, dict(df.dtypes), partition_by, repartition=False
    )
    return table.replace(df.hint("rebalance", *partition_by) if partition_by else df)


class CommitLog:
    """Tracks which units of work, such as imported files or genotyped shards, are committed to a table.

    Units are logged under a load ID before their rows are appended, and count as committed only once the table lists
    that ID. An interruption at any point therefore leaves each unit either complete or absent.
    """

    def __init__(self, table: Table, root: str, unit_schema: Schema):
        self.table = table
        self._units = list(unit_schema)
        self._entries = Table(table.spark, root, {**unit_schema, "load_id": "string"})

    def missing(self, units: DataFrame) -> DataFrame:
        """Return the ``units`` that are not yet committed to the table."""
        load_ids = self.table.loads()
        if not load_ids:
            return units
        return units.join(
            self._entries.read().where(is_one_of("load_id", load_ids)),
            self._units,
            "left_anti",
        )

    def append(self, df: DataFrame, units: DataFrame) -> None:
        """Append ``df``, which must contain all rows for ``units``, and mark those units as committed."""
        load_id = uuid.uuid4().hex
        self._entries.append(with_columns(units, load_id=literal(load_id)), load_id)
        self.table.append(df, load_id)
