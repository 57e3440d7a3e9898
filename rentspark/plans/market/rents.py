"""Base rent per square metre: price levels, distributions and trends. Only finite, positive prices are included."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    arrays_zip,
    avg,
    bit_count,
    col,
    count,
    count_if,
    grouping_id,
    inline,
    least,
    lit,
    min_by,
    month,
    percentile_approx,
    struct,
    try_divide,
    when,
    year,
    zeroifnull,
)

from rentspark.functions.columns import decode, first_matching_label
from rentspark.functions.dates import utc_month
from rentspark.operators.joins import lookup_join
from rentspark.operators.quantiles import exact_quantiles
from rentspark.schemas import FLAG_COLUMNS, OFFER_KEY
from rentspark.sources.stored_offers import filter_valid_prices, with_region
from rentspark.sources.tables import read_table

PRICE_COLUMN = "preis_qm_kalt"
PERCENTILES = (10, 25, 50, 75, 90, 99)

# Windows each offer contributes to, as (length in months, offset of the window's last month from the offer's month).
_TREND_SPANS = ((1, 0), (3, 0), (3, 1), (3, 2))
# Minimum offers per postcode. Quartiles of smaller samples are too unreliable for outlier detection.
_MIN_PEERS = 5
# The relative rank error of approximate percentiles is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 1000


def rent_by_postcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean price and exact quartiles per postcode and size class, after deduplicating offers."""
    size_class = first_matching_label(
        {"small": col("area") < 40, "medium": col("area") < 80}, otherwise="large"
    )
    offers_df = (
        _read_priced_offers(spark, data_dir)
        .groupBy(*OFFER_KEY)
        .agg(
            *(
                min_by(column, "rental_id").alias(column)
                for column in ("postcode", "area", PRICE_COLUMN)
            )
        )
        .withColumn("size_class", size_class)
    )
    quartiles = {"p25": 0.25, "median_price": 0.5, "p75": 0.75}
    sums = {"price_sum": lambda price: price}
    return exact_quantiles(
        offers_df, ["postcode", "size_class"], PRICE_COLUMN, quartiles, sums
    ).select(
        "postcode",
        "size_class",
        col("row_count").alias("offers"),
        (col("price_sum") / col("row_count")).alias("mean_price"),
        *quartiles,
    )


def rent_region_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up offer counts and prices by district, city, state and overall, pre-aggregating by postcode."""
    region_columns = ["state_name", "city", "district"]
    offers_df = _read_priced_offers(spark, data_dir)
    postcode_stats_df = offers_df.groupBy("postcode").agg(
        count("*").alias("offers"),
        F.sum(PRICE_COLUMN).alias("total"),
        F.min(PRICE_COLUMN).alias("low"),
        F.max(PRICE_COLUMN).alias("high"),
    )
    rollup_level = bit_count(grouping_id())
    return (
        with_region(
            postcode_stats_df,
            read_table(spark, data_dir, "postcode_geo"),
            *region_columns,
        )
        .rollup(*region_columns)
        .agg(
            decode(
                rollup_level, {0: "district", 1: "city", 2: "state", 3: "all"}
            ).alias("region_level"),
            F.sum("offers").alias("offers"),
            count("*").alias("postcodes"),
            (F.sum("total") / F.sum("offers")).alias("mean_price"),
            F.min("low").alias("min_price"),
            F.max("high").alias("max_price"),
        )
        .filter(col("offers") > 0)
        .fillna("", region_columns)
        .select(
            "region_level",
            *region_columns,
            "offers",
            "postcodes",
            "mean_price",
            "min_price",
            "max_price",
        )
    )


def monthly_rent_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median price, rolling three-month median and year-over-year ratio per city and load month."""
    windows = array(
        *(
            struct(lit(window_months), lit(end_offset))
            for window_months, end_offset in _TREND_SPANS
        )
    )
    prices_df = (
        _read_offers_with_city(spark, data_dir)
        .select("city", PRICE_COLUMN, utc_month("loaded_at").alias("month"))
        .select("*", inline(windows).alias("months", "months_later"))
        .withColumn("month_start", add_months("month", "months_later"))
    )
    is_single_month = col("months") == 1
    month_index = year("month_start") * 12 + month("month_start")
    prior_year_window = (
        Window.partitionBy("city").orderBy(month_index).rangeBetween(-12, -12)
    )
    return (
        exact_quantiles(
            prices_df, ["city", "month_start", "months"], PRICE_COLUMN, {"median": 0.5}
        )
        .groupBy("city", "month_start")
        .agg(
            F.max(when(is_single_month, col("row_count"))).alias("offers"),
            F.max(when(is_single_month, col("median"))).alias("median_price"),
            F.max(when(~is_single_month, col("median"))).alias("median_3m"),
        )
        .dropna(subset="offers")
        .withColumn(
            "year_ratio",
            col("median_price") / F.max("median_price").over(prior_year_window),
        )
    )


def amenity_premiums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price ratio of offers with and without each amenity, compared within each postcode.

    Each postcode is weighted by the size of its smaller group. Every amenity gets a row, even with no data to compare.
    """
    postcode_stats_df = (
        _read_priced_offers(spark, data_dir)
        .groupBy("postcode")
        .agg(*map(_amenity_comparison_agg, FLAG_COLUMNS))
    )
    return postcode_stats_df.agg(
        array(*map(_amenity_premium_agg, FLAG_COLUMNS)).alias("premiums")
    ).select(inline("premiums"))


def rent_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return offers priced more than 1.5 interquartile ranges (IQR) outside their postcode's quartiles."""
    offers_df = _read_priced_offers(spark, data_dir).select(
        "rental_id", "postcode", PRICE_COLUMN
    )
    quartiles_df = exact_quantiles(
        offers_df, ["postcode"], PRICE_COLUMN, {"p25": 0.25, "p75": 0.75}
    )
    price = col(PRICE_COLUMN)
    p25 = col("p25")
    p75 = col("p75")
    iqr_margin = (p75 - p25) * 1.5
    outlier_side = first_matching_label(
        {"low": price < p25 - iqr_margin, "high": price > p75 + iqr_margin}
    )
    return (
        lookup_join(
            offers_df, quartiles_df.filter(col("row_count") >= _MIN_PEERS), ["postcode"]
        )
        .select(*offers_df.columns, p25, p75, outlier_side.alias("side"))
        .dropna(subset="side")
    )


def approx_rent_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate price percentiles per city in one pass, using a mergeable sketch with about 0.1% rank error."""
    price_percentiles = percentile_approx(
        PRICE_COLUMN, [pct / 100 for pct in PERCENTILES], _RANK_ACCURACY
    )
    return (
        _read_offers_with_city(spark, data_dir)
        .groupBy("city")
        .agg(count("*").alias("offers"), price_percentiles.alias("prices"))
        .select(
            "*",
            inline(arrays_zip(lit(list(PERCENTILES)), "prices")).alias("pct", "price"),
        )
        .select("city", "pct", "offers", "price")
    )


def _read_priced_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_prices(read_table(spark, data_dir, "rental"))


def _read_offers_with_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_region(
        _read_priced_offers(spark, data_dir),
        read_table(spark, data_dir, "postcode_geo"),
        "city",
    )


def _amenity_comparison_agg(flag: str) -> Column:
    """Aggregate offers into counts with and without the amenity and the ratio of their mean prices."""
    price_with = when(col(flag) == 1, col(PRICE_COLUMN))
    price_without = when(col(flag) == 0, col(PRICE_COLUMN))
    ratio = avg(price_with) / avg(price_without)
    return struct(
        count(price_with).alias("with"),
        count(price_without).alias("without"),
        ratio.alias("ratio"),
    ).alias(flag)


def _amenity_premium_agg(flag: str) -> Column:
    """Aggregate the per-postcode comparisons into a struct holding the amenity's output row."""
    comparison = col(flag)
    weight = least(comparison["with"], comparison["without"])
    has_both_groups = weight > 0
    return struct(
        lit(flag).alias("amenity"),
        count_if(has_both_groups).alias("postcodes"),
        zeroifnull(F.sum(when(has_both_groups, comparison["with"]))).alias(
            "offers_with"
        ),
        zeroifnull(F.sum(when(has_both_groups, comparison["without"]))).alias(
            "offers_without"
        ),
        try_divide(F.sum(comparison["ratio"] * weight), F.sum(weight)).alias(
            "price_ratio"
        ),
    )
