"""Registry of the built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from varloom.queries import (
    annotation,
    benchmarking,
    call_sets,
    cohort,
    families,
    filtering,
    genotyping,
    intake,
    rare,
    streams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (
        intake,
        call_sets,
        genotyping,
        filtering,
        cohort,
        annotation,
        rare,
        families,
        benchmarking,
        streams,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
