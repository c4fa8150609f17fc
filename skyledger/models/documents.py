"""Save and load model parameters and evaluation reports as small, human-readable JSON files."""

import json
from typing import Any

from pyspark.sql import SparkSession

from skyledger.sources.files import StoragePath
from skyledger.sources.workspace import resolve_work_dir


def resolve_new_model_dir(spark: SparkSession, requested_dir: str | None) -> str:
    """Resolve the training output directory, failing fast if it already contains a model."""
    model_dir = resolve_work_dir(spark, requested_dir)
    if (StoragePath(spark, model_dir) / "model.json").exists():
        raise FileExistsError(
            f"{model_dir} already holds a model; train into a new folder"
        )
    return model_dir


def save_model_json(
    spark: SparkSession, model_dir: str, name: str, content: dict[str, Any]
) -> None:
    """Write ``<name>.json``. A saved model is never overwritten; use a new directory to retrain."""
    StoragePath(spark, model_dir).add_text(
        f"{name}.json", json.dumps(content, indent=2)
    )


def load_model_json(spark: SparkSession, model_dir: str, name: str) -> dict[str, Any]:
    return json.loads(StoragePath(spark, f"{model_dir}/{name}.json").read_text())
