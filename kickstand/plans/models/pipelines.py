"""Save and load MLlib pipelines, versioned in a store like any table."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer

from kickstand.sources.store import Store
from kickstand.sources.stored import Stored

MODEL_TABLE = "model"


def add_columns_stage(*columns: str) -> SQLTransformer:
    """Build a pipeline stage that adds columns, each given as an aliased SQL expression."""
    return SQLTransformer(statement=f"SELECT *, {', '.join(columns)} FROM __THIS__")


def load_model(store: Store, version: int | None = None) -> PipelineModel:
    """Load the pipeline published by a model job, ready to score new rows."""
    (path,) = store.version(version).tables[MODEL_TABLE].paths
    return PipelineModel.read().session(store.spark).load(path)


def save_model(model: PipelineModel, store: Store) -> None:
    path = store.new_folder(MODEL_TABLE)
    model.write().session(store.spark).save(path)
    store.publish({MODEL_TABLE: Stored([path], {}, "mllib")})


def save_and_reload(model: PipelineModel, store: Store) -> PipelineModel:
    """Save the model and return the reloaded copy, so that scoring uses exactly what was stored."""
    save_model(model, store)
    return load_model(store)
