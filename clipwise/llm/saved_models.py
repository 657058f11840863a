"""Save and load fitted corpus models as JSON, so later crawls are scored consistently without refitting."""

from __future__ import annotations

import json
from dataclasses import asdict
from typing import Any, get_args

import numpy as np
from pyspark.sql import SparkSession

from clipwise.llm.quality_classifier import QualityClassifier
from clipwise.llm.quality_rules import QualityRules
from clipwise.llm.toxicity import ToxicityChain
from clipwise.sources import files

Model = QualityClassifier | QualityRules | ToxicityChain

_MODEL_CLASSES = {model_class.__name__: model_class for model_class in get_args(Model)}


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Write ``model`` to a new file atomically. An existing file is never overwritten."""
    record = {"kind": type(model).__name__, "fields": asdict(model)}
    files.create_text_file(spark, path, json.dumps(record, default=_array_record))


def load_model(spark: SparkSession, path: str) -> Model:
    """Load a model written by ``save_model``, restoring its weights exactly."""
    record = json.loads(files.read_bytes(spark, path))
    if record.get("kind") not in _MODEL_CLASSES:
        raise ValueError(f"{path} holds none of the models {', '.join(_MODEL_CLASSES)}")
    return _MODEL_CLASSES[record["kind"]](
        **{name: _restored(value) for name, value in record["fields"].items()}
    )


def _array_record(array: np.ndarray) -> dict[str, Any]:
    return {"dtype": array.dtype.name, "values": array.tolist()}


def _restored(value: Any) -> Any:
    if isinstance(value, dict):
        return np.array(value["values"], value["dtype"])
    return tuple(map(_restored, value)) if isinstance(value, list) else value
