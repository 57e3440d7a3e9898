"""Exact deduplication by progressive refinement.

Documents are grouped by length, then by prefix hash where lengths collide, and only the remaining candidates are
normalised and hashed in full. Texts are duplicates if they are identical after ASCII lowercasing, which preserves
length. Groups are pre-aggregated before the shuffle, so a text can have any number of duplicates.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    substring,
    translate,
    unhex,
    when,
    xxhash64,
)

from rentspark.functions.columns import ColumnOrName
from rentspark.llm.tasks import null_to_empty
from rentspark.operators.joins import lookup_join, flag_candidate_matches
from rentspark.operators.ranking import first_per_key
from rentspark.session import checkpoint_to_parquet

PREFIX_CHARS = 64


def content_hash(text: ColumnOrName) -> Column:
    """Return the hex-encoded SHA-256 of the normalised text."""
    return sha2(_normalise_text(null_to_empty(text)), 256)


def find_exact_duplicates(
    docs: DataFrame, prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Return every row without `text`, adding its duplicate group's `keep_id` and `group_size`, and a `kept` flag.

    Each group keeps the row with the largest id; null ids rank lowest. Null and empty texts are treated as equal.
    Identical rows are counted individually, and only one of them is kept.
    """
    flagged_df = _flag_duplicate_candidates(
        docs, struct("*").dropFields("text"), prefix_chars
    )
    candidate_hash = when(col("suspect"), unhex(content_hash("text")))
    rank = struct("doc_id", monotonically_increasing_id().alias("serial"))
    flagged_df = checkpoint_to_parquet(
        flagged_df.select("row", candidate_hash.alias("content"), rank.alias("rank"))
    )

    unique_df = flagged_df.filter(col("content").isNull()).withColumns(
        {"best": col("rank"), "size": lit(1)}
    )
    candidates_df = flagged_df.filter(col("content").isNotNull())
    groups_df = candidates_df.groupBy("content").agg(
        F.max("rank").alias("best"), count("*").alias("size")
    )
    annotated_row = (
        col("row")
        .withField("keep_id", col("best.doc_id"))
        .withField("group_size", col("size"))
        .withField("kept", col("rank.serial") == col("best.serial"))
    )
    return (
        lookup_join(candidates_df, groups_df, ["content"])
        .unionByName(unique_df)
        .select(annotated_row.alias("row"))
        .select("row.*")
    )


def drop_exact_duplicates(
    docs: DataFrame, prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Return the rows that `find_exact_duplicates` keeps, unchanged. Only duplicate candidates' texts are shuffled."""
    flagged_df = _flag_duplicate_candidates(docs, struct("*"), prefix_chars)
    candidates_df = flagged_df.filter("suspect").select(
        "row", content_hash("text").alias("content")
    )
    deduplicated_df = first_per_key(
        candidates_df, ["content"], [desc("row.doc_id"), "row.text"]
    )
    return (
        flagged_df.filter(~col("suspect"))
        .select("row.*")
        .union(deduplicated_df.select("row.*"))
    )


def _flag_duplicate_candidates(
    docs: DataFrame, row: Column, prefix_chars: int
) -> DataFrame:
    """Return each document's `row`, id and text, flagging possible duplicates as `suspect`. All others are unique."""
    keyed_df = docs.select(
        row.alias("row"),
        "doc_id",
        "text",
        octet_length(null_to_empty("text")).alias("length"),
        xxhash64(
            _normalise_text(substring(null_to_empty("text"), 1, prefix_chars))
        ).alias("prefix"),
    )
    keys_df = checkpoint_to_parquet(keyed_df.select("length", "prefix"))
    same_length_df = flag_candidate_matches(
        keys_df, _find_duplicate_keys(keys_df, ["length"]), ["length"]
    ).filter("suspect")
    return flag_candidate_matches(
        keyed_df,
        _find_duplicate_keys(same_length_df, ["length", "prefix"]),
        ["length", "prefix"],
    )


def _find_duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).count().filter(col("count") > 1)


def _normalise_text(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)
