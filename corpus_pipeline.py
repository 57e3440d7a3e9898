"""Pipeline that cleans raw documents and packs them into training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All stages except the last
return the document columns and pass extra columns through unchanged. In every stage, null text is treated as empty,
text is never truncated, other nulls are treated as ordinary values, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from rentspark.llm.exact_dedup import drop_exact_duplicates
from rentspark.llm.jobs import pack_for_training, train_quality_model, read_corpus_table
from rentspark.llm.quality import drop_low_quality
from rentspark.llm.secret_scan import redact_secrets
from rentspark.llm.simhash import drop_near_duplicates
from rentspark.session import get_application_session, checkpoint_to_parquet


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a classifier trained on the labels in `sf_dir`. Identical texts get the same prediction."""
    return drop_low_quality(docs, train_quality_model(spark, sf_dir))


def keep_one_of_equals(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case. Keep the row with the largest id (nulls last)."""
    return drop_exact_duplicates(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute the character count of affected documents. Nothing else is changed or dropped."""
    return redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split document tokens into segments of full-length sequences. Duplicate rows are each packed."""
    return pack_for_training(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", keep_one_of_equals),
    ("simhash_near_dedup", keep_one_of_similar),
    ("secret_scan", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, checkpointing each result to the shared directory."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = checkpoint_to_parquet(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "--input",
        required=True,
        help="folder with documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the pieces of the sequences"
    )
    options = parser.parse_args()
    run(get_application_session(), options.input).write.parquet(options.output)


if __name__ == "__main__":
    main()
