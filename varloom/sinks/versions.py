"""Atomic publishing of versioned output folders.

A run writes a draft to a path that readers ignore, and renames it to the next ``version=NNNNNN`` once it is complete.
Folders that the new version no longer references are then retired, so readers see only the current data, and a failed
run leaves the previous output unchanged. Retired folders are deleted only if the current process published them; those
from earlier runs are archived in a hidden folder. Each output supports only one writer at a time.
"""

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import SparkSession

from varloom.errors import MissingInputError
from varloom.storage import UNPUBLISHED_DIR, Location

COMPLETE_MARKER = "_COMPLETE"

_published_by_this_process: set[tuple[str, str]] = set()


@dataclass
class Version:
    """The output folder of one run. ``record`` is its metadata, saved as JSON in the commit marker.

    In ``record``, ``folders`` lists the active folders from any version and ``replaced`` the overwritten partitions.
    """

    root: str
    name: str
    record: dict[str, Any] = field(default_factory=dict)
    is_draft: bool = False

    @property
    def path(self) -> str:
        return (
            f"{self.root}/{UNPUBLISHED_DIR}/draft-{self.record['id']}"
            if self.is_draft
            else f"{self.root}/{self.name}"
        )


class VersionedFolder:
    """Manages the versions of one output folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _numbers(self) -> list[int]:
        matches = (
            re.fullmatch(r"version=(\d+)", name)
            for name in Location(self.spark, self.root).children()
        )
        return sorted((int(match[1]) for match in matches if match), reverse=True)

    def _version(self, number: int) -> Version:
        return Version(self.root, f"version={number:06d}")

    def _with_record(self, version: Version) -> Version:
        """Return the version with ``record`` loaded from its commit marker, or left empty if it is uncommitted."""
        marker = Location(self.spark, f"{version.path}/{COMPLETE_MARKER}")
        return Version(
            version.root,
            version.name,
            json.loads(marker.read_text()) if marker.exists() else {},
        )

    def latest(self) -> Version | None:
        """Return the latest committed version, or None if there is none."""
        versions = map(self._with_record, map(self._version, self._numbers()))
        return next((version for version in versions if version.record), None)

    def current(self) -> Version:
        """Return the latest committed version, or raise ``MissingInputError`` if there is none."""
        version = self.latest()
        if version is None:
            raise MissingInputError(f"no complete output in {self.root}")
        return version

    def superseded(self) -> list[str]:
        """Return the paths of retired versions and unfinished drafts from earlier runs."""
        folder = f"{self.root}/{UNPUBLISHED_DIR}"
        return [f"{folder}/{name}" for name in Location(self.spark, folder).children()]

    @contextmanager
    def publish(self) -> Iterator[Version]:
        """Yield a draft and commit it as the current version if the block exits without an error."""
        previous = self.latest()
        name = self._version(max(self._numbers(), default=0) + 1).name
        version = Version(self.root, name, {"id": uuid.uuid4().hex}, is_draft=True)
        yield version
        draft, version.is_draft = (
            Location(self.spark, version.path).make_folder(),
            False,
        )
        draft.move_to(Location(self.spark, version.path))
        Location(self.spark, f"{version.path}/{COMPLETE_MARKER}").create_text(
            json.dumps(version.record)
        )
        _published_by_this_process.add((version.path, version.record["id"]))
        self._retire(version, previous)

    def _retire(self, current: Version, previous: Version | None) -> None:
        active_versions = {
            current.name,
            *(folder.split("/")[0] for folder in current.record.get("folders", [])),
        }
        for version in map(self._version, self._numbers()):
            replaced = [
                folder
                for folder in current.record.get("replaced", [])
                if folder.startswith(f"{version.name}/")
            ]
            if stale_folders := (
                replaced if version.name in active_versions else [version.name]
            ):
                version_key = (
                    version.path,
                    self._with_record(version).record.get("id"),
                )
                for folder in stale_folders:
                    (
                        self._delete
                        if version_key in _published_by_this_process
                        else self._hide
                    )(folder)
                if version.name not in active_versions:
                    _published_by_this_process.discard(version_key)
        # The previous run may have been interrupted before retiring all the partitions it replaced.
        for folder in previous.record.get("replaced", []) if previous else []:
            self._hide(folder)

    def _delete(self, owned_folder: str) -> None:
        location = Location(self.spark, f"{self.root}/{owned_folder}")
        location.filesystem.delete(location.hadoop_path, True)

    def _hide(self, folder: str) -> None:
        if (location := Location(self.spark, f"{self.root}/{folder}")).exists():
            name = folder.replace("/", "-").replace("=", "-")
            location.move_to(
                Location(self.spark, f"{self.root}/{UNPUBLISHED_DIR}/retired-{name}")
            )
