"""Jobs that determine which URLs a crawl should request."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    col,
    concat,
    count,
    count_distinct,
    explode,
    lit,
    max_by,
    row_number,
    sequence,
    size,
    struct,
    when,
)

from rentspark.functions.columns import ColumnOrName, decode, first_matching_label
from rentspark.functions.json_values import (
    JSON_ARRAY_TYPE,
    json_integer,
    json_text,
    object_schema,
)
from rentspark.operators.ranking import first_per_key, last_per_key
from rentspark.operators.windows import with_quantile_chunks
from rentspark.schemas import OFFER_KEY, PORTAL_A, PORTAL_B, PORTAL_C
from rentspark.sources import portal_a, portal_b
from rentspark.sources.result_pages import get_request_candidates
from rentspark.sources.stored_offers import exclude_known_offers
from rentspark.sources.tables import (
    GONE_STATUSES,
    HTTP_OK,
    RESPONSE_ORDER,
    read_table_infer_schema,
    read_table,
)

# The flat JSON portal's codes for the crawled city, for whole flats and houses, and for open-ended contracts.
CITY_ID = 8
CATEGORIES = (1, 2, 3)
OPEN_ENDED_RENT_TYPE = 2


def request_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the saved searches into one result-page URL per category and page."""
    query_strings = {
        PORTAL_A: _build_query_string(
            category="category",
            rent_type=lit(OPEN_ENDED_RENT_TYPE),
            limit="page_size",
            page="page_no",
        ),
        PORTAL_B: _build_query_string(
            realestatetype="category", pagesize="page_size", pagenumber="page_no"
        ),
        PORTAL_C: _build_query_string(cp="page_no"),
    }
    url = concat("base_url", decode(col("site"), query_strings))
    categories = when(col("site") == PORTAL_C, lit([""])).otherwise(
        array_distinct("categories")
    )
    return (
        read_table(spark, data_dir, "search_specs")
        .filter(col("page_count") >= 1)
        .withColumn("category", explode(categories))
        .withColumn("page_no", explode(sequence(lit(1), "page_count")))
        .select("search_id", "category", "page_no", "site", url.alias("url"))
        .filter(col("url").isNotNull())
    )


def known_ids_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids stored at the start of a run, with their ascending rank per site and the site's row count.

    Because site has low cardinality, ids are ranked within chunks and offset by the id count of preceding chunks.
    """
    rental = with_quantile_chunks(
        read_table_infer_schema(spark, data_dir, "rental").select(*OFFER_KEY),
        "offer_id",
        "chunk",
    )
    chunk_keys = ["site", "chunk"]
    site_window = Window.partitionBy("site")
    offsets = (
        rental.groupBy(*chunk_keys)
        .agg(count("*").alias("rows"), count_distinct("offer_id").alias("ids"))
        .withColumn(
            "ids_before", F.sum("ids").over(site_window.orderBy("chunk")) - col("ids")
        )
        .withColumn("site_rows", F.sum("rows").over(site_window))
    )
    rank_in_chunk = row_number().over(
        Window.partitionBy(*chunk_keys).orderBy("offer_id")
    )
    ids = rental.distinct().join(offsets, chunk_keys)
    return ids.select(
        *OFFER_KEY, (col("ids_before") + rank_in_chunk).alias("id_rank"), "site_rows"
    )


def detail_request_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each run's queue of detail requests, with the result-page entry that first listed each offer.

    Swap offers and stored offers are excluded, and offers are deduplicated within each run.
    """
    candidates = get_request_candidates(read_table(spark, data_dir, "list_pages"))
    first_occurrences = first_per_key(
        candidates, ["run_id", *OFFER_KEY], [*RESPONSE_ORDER, "pos"]
    )
    requests = exclude_known_offers(
        first_occurrences, read_table(spark, data_dir, "rental")
    )
    base_url = decode(
        col("site"), {PORTAL_A: portal_a.DETAIL_URL, PORTAL_B: portal_b.DETAIL_URL}
    )
    return requests.select(
        "run_id",
        *OFFER_KEY,
        "fetch_id",
        "pos",
        concat(base_url, "offer_id").alias("url"),
    )


def detail_retry_queue(
    spark: SparkSession, data_dir: str, most_attempts: int = 3
) -> DataFrame:
    """Return the detail URLs with no successful response in any run, and the `action` to take for each.

    The action is 'gone' if the last status is in `GONE_STATUSES`, 'give_up' after `most_attempts`, otherwise 'retry'.
    """
    action_conditions = {
        "gone": col("last_status").isin(*GONE_STATUSES),
        "give_up": col("attempts") >= most_attempts,
    }
    return (
        read_table(spark, data_dir, "detail_docs")
        .groupBy("site", "url")
        .agg(
            count_distinct("fetch_id").alias("attempts"),
            max_by("status", struct(*RESPONSE_ORDER)).alias("last_status"),
            F.max("fetched_at").alias("last_at"),
            bool_or(col("status") == HTTP_OK).alias("has_succeeded"),
        )
        .filter(~col("has_succeeded"))
        .withColumn(
            "action", first_matching_label(action_conditions, otherwise="retry")
        )
        .drop("has_succeeded")
    )


def search_predicate_filter(
    spark: SparkSession,
    data_dir: str,
    city_id: int = CITY_ID,
    categories: tuple[int, ...] = CATEGORIES,
    rent_type: int = OPEN_ENDED_RENT_TYPE,
) -> DataFrame:
    """Return the flat JSON portal's offers whose latest document matches the search filters and has an image."""
    schema = object_schema(
        "offer_title", "city_id", "category", "rent_type", images=JSON_ARRAY_TYPE
    )
    category = json_integer("tokens.category", "int")
    meets_conditions = (
        (json_integer("tokens.city_id") == city_id)
        & category.isin(*categories)
        & (json_integer("tokens.rent_type") == rent_type)
        & (size("tokens.images") > 0)
    )
    documents = portal_a.parse_detail_documents(
        read_table(spark, data_dir, "detail_docs"), schema
    ).select(
        "offer_id",
        *RESPONSE_ORDER,
        category.alias("category"),
        json_text("tokens.offer_title").alias("title"),
        meets_conditions.alias("meets_conditions"),
    )
    latest = last_per_key(documents, ["offer_id"], RESPONSE_ORDER)
    return latest.filter("meets_conditions").select(
        "offer_id", "fetch_id", "category", "title"
    )


def _build_query_string(**parameters: ColumnOrName) -> Column:
    """Concatenate '&name=value' for each parameter, without URL encoding. Return null if any value is null."""
    return concat(
        *(concat(lit(f"&{name}="), value) for name, value in parameters.items())
    )
