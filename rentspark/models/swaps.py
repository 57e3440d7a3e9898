"""A text classifier that detects swap offers, including those with no swap keyword in the title."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_if,
    lit,
    lower,
    regexp_extract_all,
    try_divide,
    when,
)

from rentspark.functions.json_values import json_integer, json_text, object_schema
from rentspark.functions.text import mentions_swap
from rentspark.models.training import fit, new_model_dir, with_held_out
from rentspark.operators.ranking import first_per_key
from rentspark.session import checkpoint, resolve_output_dir
from rentspark.sinks.feeds import write_report
from rentspark.sources import portal_a
from rentspark.sources.tables import RESPONSE_ORDER, read_table


def extract_labelled_offers(detail_docs_df: DataFrame) -> DataFrame:
    """Extract title, description and `label` (the advertiser's swap flag, if any) from each offer's first document."""
    schema = object_schema(
        "offer_title", "freetext_property_description", "offer_in_exchange"
    )
    swap_flag = json_integer("tokens.offer_in_exchange", "int")
    parsed_df = portal_a.parse_detail_documents(detail_docs_df, schema).select(
        "offer_id",
        *RESPONSE_ORDER,
        json_text("tokens.offer_title").alias("title"),
        json_text("tokens.freetext_property_description").alias("description"),
        when(swap_flag.isin(0, 1), swap_flag).alias("label"),
    )
    return first_per_key(parsed_df, ["offer_id"], RESPONSE_ORDER)


def train_swap_model(train_df: DataFrame, model_dir: str) -> None:
    """Fit a logistic regression on a binary bag of words from title and description, and save it to a new directory."""
    pipeline = Pipeline(
        stages=[
            HashingTF(
                inputCol="words", outputCol="features", numFeatures=2**16, binary=True
            ),
            LogisticRegression(
                family="binomial",
                regParam=1e-3,
                standardization=False,
                maxIter=30,
                tol=1e-4,
            ),
        ]
    )
    fit(pipeline, _with_words(train_df), untrained=0.5).save(model_dir)


def score_swaps(offers_df: DataFrame, model_dir: str) -> DataFrame:
    """Add `score`, the probability that an offer is swap-only according to a saved model."""
    scored_df = PipelineModel.load(model_dir).transform(_with_words(offers_df))
    score = (
        vector_to_array("probability")[1]
        if "probability" in scored_df.columns
        else col("prediction")
    )
    return scored_df.select(*offers_df.columns, score.alias("score"))


def swap_offer_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on labelled offers from portal A (flat JSON) outside the held-out set, then score all of its offers.

    Also writes a report of held-out ROC AUC, precision and recall for the model and the keyword baseline.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    model_dir = new_model_dir(output_dir, "swaps")
    offers_df = checkpoint(
        with_held_out(
            extract_labelled_offers(read_table(spark, data_dir, "detail_docs"))
        )
    )
    is_labelled = col("label").isNotNull()
    is_held_out = col("held_out")
    train_swap_model(offers_df.filter(is_labelled & ~is_held_out), model_dir)
    scored_df = score_swaps(offers_df, model_dir).withColumn(
        "keyword_hit", coalesce(mentions_swap("title"), lit(False))
    )
    metrics_df = _evaluate_model(scored_df.filter(is_labelled & is_held_out))
    write_report(
        metrics_df.withColumn("model", lit(model_dir)), output_dir, "swap_classifier"
    )
    return scored_df.select("offer_id", "label", "held_out", "keyword_hit", "score")


def _with_words(offers_df: DataFrame) -> DataFrame:
    text = lower(concat_ws(" ", "title", "description"))
    return offers_df.withColumn("words", regexp_extract_all(text, lit(r"\p{L}+"), 0))


def _evaluate_model(scored_df: DataFrame) -> DataFrame:
    """Compute metrics for the model and the keyword baseline from a score histogram of at most 10,001 bins."""
    histogram_df = (
        scored_df.withColumns(
            {
                "model": F.round("score", 4),
                "keywords": col("keyword_hit").cast("double"),
            }
        )
        .unpivot("label", ["model", "keywords"], "method", "step")
        .groupBy("method", "step")
        .agg(
            count_if(col("label") == 1).alias("swaps"),
            count_if(col("label") == 0).alias("others"),
        )
    )
    positives = col("swaps").cast("double")
    negatives = col("others")
    negatives_below = (
        F.sum(negatives).over(Window.partitionBy("method").orderBy("step"))
        - negatives / 2
    )
    prediction = (col("step") >= 0.5).cast("int")
    return (
        histogram_df.withColumn("pairs_in_order", positives * negatives_below)
        .groupBy("method")
        .agg(
            try_divide(
                F.sum("pairs_in_order"), F.sum(positives) * F.sum(negatives)
            ).alias("area_under_roc"),
            try_divide(
                F.sum(prediction * positives),
                F.sum(prediction * (positives + negatives)),
            ).alias("precision"),
            try_divide(F.sum(prediction * positives), F.sum(positives)).alias("recall"),
        )
    )
