"""Reuse outputs from earlier runs so that an interrupted pipeline resumes at its first incomplete stage."""

import hashlib
import json
import logging
from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession

from varloom.sinks.versions import Version, VersionedFolder
from varloom.storage import Location

log = logging.getLogger(__name__)


def build_if_stale(
    spark: SparkSession, root: str, build: Callable[[], Any], *dependencies: Any
) -> Version:
    """Return the current version of the output at ``root``, calling ``build`` first if it is missing or stale.

    ``dependencies`` are the output's settings, input fingerprints and upstream versions. A completed version gets a
    marker file named with their hash, so changing any of them rebuilds this stage and all downstream stages.
    """
    dependencies_json = json.dumps(
        [dep.record["id"] if isinstance(dep, Version) else dep for dep in dependencies]
    )
    marker_file = (
        f"_MADE_FROM_{hashlib.sha256(dependencies_json.encode()).hexdigest()[:16]}"
    )
    versions = VersionedFolder(spark, root)
    version = versions.latest()
    if version and Location(spark, f"{version.path}/{marker_file}").exists():
        log.info("reusing %s (%d rows)", version.path, version.record["rows"])
        return version
    build()
    version = versions.current()
    Location(spark, f"{version.path}/{marker_file}").create_text(dependencies_json)
    log.info("built %s (%d rows)", version.path, version.record["rows"])
    return version
