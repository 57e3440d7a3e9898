"""Jobs that apply the corpus operators to the tables in a data directory. Long outputs are reported as hashes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    col,
    concat_ws,
    crc32,
    inline,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from rentspark.llm import bpe
from rentspark.llm.byte_network import ByteNetwork
from rentspark.llm.exact_dedup import content_hash, find_exact_duplicates
from rentspark.llm.packing import pack_documents
from rentspark.llm.quality import fit_quality_model, score_quality
from rentspark.llm.repeats import remove_duplicate_substrings
from rentspark.llm.secret_scan import RANDOM, SHAPES, find_secrets
from rentspark.llm.sharding import assign_shards
from rentspark.llm.simhash import near_duplicate_groups
from rentspark.llm.tasks import null_to_empty

SHARDS = 8
WORD_TOKENIZER = "word_bpe_49k.json"
PACKING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 1


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read `{data_dir}/{name}.parquet` without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the smallest id in its near-duplicate group."""
    groups_df = near_duplicate_groups(read_corpus_table(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as kind:start:end, with counts and a hash of those matching a known pattern."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_secrets(kind: str) -> Column:
        return (
            size(F.filter("secrets", lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return find_secrets(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *map(count_secrets, SHAPES),
        sha2(
            format_spans(F.filter("secrets", lambda span: span.kind != RANDOM)), 256
        ).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and checksums of both results."""
    tokenizer = bpe.resolve_tokenizer_path(WORD_TOKENIZER)
    checksums = bpe.token_checksums(bpe.encode("text", tokenizer), tokenizer)
    return read_corpus_table(spark, data_dir).select("doc_id", inline(array(checksums)))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of eight shards balanced by byte size, and add a checksum of its text."""
    docs = read_corpus_table(spark, data_dir).withColumn(
        "text_crc32", crc32(null_to_empty("text"))
    )
    return assign_shards(docs, SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def train_quality_model(spark: SparkSession, data_dir: str) -> ByteNetwork:
    """Train the quality model on the labels in `data_dir`, holding out a fifth of the ids for evaluation."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())
    return fit_quality_model(read_corpus_table(spark, data_dir), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and flag whether its label was held out from training."""
    scored_df = score_quality(
        read_corpus_table(spark, data_dir), train_quality_model(spark, data_dir)
    )
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, for each document, the id retained from its duplicate group and the hash of its normalised text."""
    docs = read_corpus_table(spark, data_dir).select(
        "doc_id", "text", content_hash("text").alias("text_sha256")
    )
    return find_exact_duplicates(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def pack_for_training(docs: DataFrame) -> DataFrame:
    """Pack documents into 2048-token sequences that preserve source proportions; return the pieces with checksums."""
    pieces_df = pack_documents(
        docs, bpe.resolve_tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
        "ids",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return pack_for_training(read_corpus_table(spark, data_dir)).drop("ids")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes each document duplicates from earlier documents, and hash the remaining text."""
    zero = lit(0).cast("bigint")
    return remove_duplicate_substrings(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        "n_bytes",
        aggregate(
            "removed", zero, lambda total, span: total + span.end - span.start
        ).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0
