"""Job registry, keyed by name. A job takes a SparkSession and a landing directory and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from footfall.plans import (
    comparisons,
    incremental,
    loading,
    models,
    profiles,
    publishing,
    quality,
    refresh,
    register,
    spatial,
    staging,
    summaries,
    trends,
    updates,
)
from footfall.streaming import ingestion, monitoring, traffic

_BATCH_MODULES = [
    refresh,
    updates,
    loading,
    staging,
    publishing,
    incremental,
    register,
    profiles,
    quality,
]
_ANALYSIS_MODULES = [summaries, comparisons, trends, spatial, models]
_STREAMING_MODULES = [ingestion, traffic, monitoring]

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _BATCH_MODULES + _ANALYSIS_MODULES + _STREAMING_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}
