"""Shared helpers for the held-out split, fitting and model directories. Predictions always use a saved model."""

import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def with_held_out(offers_df: DataFrame) -> DataFrame:
    """Flag 20% of offers as `held_out` from training. Splitting by id keeps all rows of an offer in the same set."""
    return offers_df.withColumn("held_out", col("offer_id") % 5 == 0)


def new_model_dir(output_dir: str, name: str) -> str:
    """Return a unique model directory path, so earlier models are not overwritten."""
    return f"{output_dir}/models/{name}-{uuid.uuid4().hex[:12]}"


def fit(pipeline: Pipeline, train_df: DataFrame, untrained: float) -> PipelineModel:
    """Fit the pipeline. If `train_df` is empty, return a model whose `prediction` is the constant `untrained`."""
    if train_df.isEmpty():
        statement = f"SELECT *, double({untrained}) AS prediction FROM __THIS__"
        return PipelineModel([SQLTransformer(statement=statement)])
    return pipeline.fit(train_df)
