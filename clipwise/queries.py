"""Registry of the built-in queries."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from clipwise.plans import (
    candidates,
    evaluation,
    feature_refresh,
    features,
    incremental,
    models,
    online,
    ranker,
    reports,
    similarity,
)
from clipwise.streaming import attribution, ingest, metrics, playbacks, search

_BATCH_MODULES = (
    incremental,
    features,
    feature_refresh,
    similarity,
    candidates,
    evaluation,
    reports,
)
_MODEL_MODULES = (models, ranker, online)
_STREAMING_MODULES = (ingest, metrics, playbacks, attribution, search)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function in the job modules with the signature ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in _BATCH_MODULES + _MODEL_MODULES + _STREAMING_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
