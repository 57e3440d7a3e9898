"""Score document quality with a byte-level network trained on labelled examples."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, col, lit, xxhash64

from rentspark.llm import arrays
from rentspark.llm.byte_network import (
    CHUNK_BYTES,
    ByteNetwork,
    split_into_chunks,
    train,
)
from rentspark.llm.tasks import text_udf_column
from rentspark.session import checkpoint_to_parquet

THRESHOLD = 0.3


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 4096,
    chunks_per_example: int = 16,
    steps: int = 1000,
    seed: int = 0,
) -> ByteNetwork:
    """Train a model to predict `labels` (doc_id, quality 0 or 1) from text alone.

    The network is fitted on a bounded sample: at most `max_examples` documents, selected by a hash of their ids, with
    at most `chunks_per_example` evenly spaced chunks each. With the defaults, the sample is at most 16 MiB.

    Null, conflicting and unmatched labels are dropped, and duplicate labels count once. With no training examples, the
    network scores every text 0.5.
    """
    sample_key = xxhash64("doc_id", lit(seed))
    mean_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
    )
    valid_labels = mean_labels.filter(col("label").isin(0, 1)).join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = checkpoint_to_parquet(
        valid_labels.orderBy(sample_key).limit(max_examples)
    )

    def sample_chunks(texts: pa.Array) -> pa.Array:
        chunks, offsets = split_into_chunks(*arrays.flatten_bytes(texts))
        chunked_docs = (chunks[start:end] for start, end in zip(offsets, offsets[1:]))
        return pa.array(
            [
                doc[:: -(-len(doc) // chunks_per_example)].tobytes()
                for doc in chunked_docs
            ],
            pa.binary(),
        )

    examples = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    chunks = text_udf_column(sample_chunks, "binary", "text")
    examples = examples.select(
        "doc_id", col("label").cast("int"), chunks.alias("chunks")
    )
    sample = examples.orderBy(sample_key, "chunks").limit(max_examples).toArrow()
    data, offsets = arrays.flatten_bytes(sample["chunks"])
    return train(
        data.reshape(-1, CHUNK_BYTES),
        offsets // CHUNK_BYTES,
        sample["label"].to_numpy(),
        steps,
        seed,
    )


def score_quality(
    docs: DataFrame, model: ByteNetwork, threshold: float = THRESHOLD
) -> DataFrame:
    """Add `score`, the probability that the full text is high quality, and `predicted` (1 if >= `threshold`, else 0).

    Null or empty text is scored as one chunk of padding. Identical texts get the same score regardless of other columns.
    """
    scored = docs.withColumn("score", _score_column(model))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: ByteNetwork, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows for which `score_quality` predicts 1, without adding columns."""
    return docs.filter(_score_column(model) >= threshold)


def _score_column(model: ByteNetwork) -> Column:
    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            model.probabilities(*split_into_chunks(*arrays.flatten_bytes(texts))).round(
                7
            )
        )

    return text_udf_column(score_batch, "double", "text")
