"""Lookup joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from rentspark.session import get_shuffle_partitions

# Maximum number of salts per key in `salted_join`, which also caps the number of keys treated as hot.
_MAX_SALTS = 1000
# Maximum number of rows in a key bitmap, each holding one 64-bit word.
_BITMAP_WORDS = 1 << 21


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed `df` to a `lookup` of any size with few rows per key.

    Spark broadcasts the lookup if its measured size is small. Otherwise adaptive query execution (AQE) splits skewed
    partitions, but only when both sides come directly from a shuffle and no downstream step relies on the join's
    partitioning. Aggregating by the join keys, either in the lookup or after the join, would silently disable that.
    A redundant join key gives the join its own partitioning, which avoids both cases.
    """
    key_field = df.schema[keys[-1]]
    key_hash = F.hash(col(key_field.name).try_cast(key_field.dataType))
    left = df.withColumn("_key_hash", key_hash)
    right = lookup.withColumn("_key_hash", key_hash)
    return left.join(right, [*keys, "_key_hash"], how).drop("_key_hash")


def salted_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str, salt_by: str
) -> DataFrame:
    """Join like `lookup_join`, but salt hot keys instead of relying on AQE skew detection.

    One shuffle-free pass over the key columns finds all keys with more than one task's share of the rows. Their
    rows are salted by a hash of the `salt_by` column, and the matching lookup rows are replicated for every salt.
    """
    num_salts = min(get_shuffle_partitions(df.sparkSession), _MAX_SALTS)
    key_hash = xxhash64(*keys)
    is_hot = key_hash.isin(
        df.select(key_hash.alias("code"))
        .freqItems(["code"], support=1 / num_salts)
        .first()[0]
    )
    left = df.withColumn(
        "_salt", when(is_hot, pmod(F.hash(salt_by), lit(num_salts))).otherwise(0)
    )
    right = lookup.withColumn(
        "_salt", explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    )
    return left.join(right, [*keys, "_salt"], how).drop("_salt")


def flag_candidate_matches(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add `suspect`: true for all rows whose `keys` occur in `lookup`, plus a few false positives.

    `df` is not shuffled. The lookup keys are hashed into a fixed-size bitmap (a single-hash Bloom filter), so the
    broadcast size is bounded regardless of key count. Beyond a few hundred million keys, most rows are flagged.
    """
    key_hash = xxhash64(*keys)
    word_index = pmod(shiftright(key_hash, 6), lit(_BITMAP_WORDS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = lookup.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    joined = df.withColumn("_word", word_index).join(broadcast(bitmap), "_word", "left")
    return joined.withColumn(
        "suspect", coalesce("_bits", lit(0)).bitwiseAND(bit_mask) != 0
    ).drop("_word", "_bits")


def filter_by_batch_keys(
    table: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter a large table to the keys present in a batch. Cache or store the batch so that Spark knows its size.

    An anti join cannot broadcast its left side, so it would shuffle the whole table even for a tiny batch. An anti
    join against the filtered table is cheap, and filtering only requires a scan.
    """
    return lookup_join(table, batch.select(*keys).distinct(), keys, "left_semi")
