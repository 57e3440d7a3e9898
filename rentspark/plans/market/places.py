"""Geospatial analytics for offers. Rows without valid coordinates are excluded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    col,
    count_distinct,
    explode,
    lit,
    min_by,
    size,
    try_divide,
)

from rentspark.functions.geo import grid_cell, is_valid_coordinate
from rentspark.operators.components import with_component
from rentspark.operators.joins import lookup_join
from rentspark.operators.neighbours import (
    with_nearest_landmark,
    with_nearest_neighbours,
)
from rentspark.operators.quantiles import exact_quantiles
from rentspark.session import checkpoint
from rentspark.sources.stored_offers import (
    filter_valid_coordinates,
    filter_valid_prices,
)
from rentspark.sources.tables import read_table

# Grid resolutions in cells per degree, for the rent map and for dense area detection.
ZOOM_LEVELS = (1, 10, 100)
DENSITY_ZOOM = 100

_POINT_COLUMN_MAP = {
    "rental_id": "id",
    "geo_latitude": "latitude",
    "geo_longitude": "longitude",
}
# Cell ids are in row-major order. Rows are padded with unused ids so adjacency does not wrap around the date line.
_CELLS_PER_ROW = 100_000
_NEIGHBOUR_CELL_OFFSETS = (1, _CELLS_PER_ROW - 1, _CELLS_PER_ROW, _CELLS_PER_ROW + 1)


def rent_map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offer count, exact median price and distinct postcode count per grid cell at three zoom levels."""
    cell_keys = ["cells_per_degree", "cell_y", "cell_x"]
    offers = _with_grid_cells(
        filter_valid_prices(
            filter_valid_coordinates(read_table(spark, data_dir, "rental"))
        ),
        *ZOOM_LEVELS,
    )
    postcode_counts = offers.groupBy(*cell_keys).agg(
        count_distinct("postcode").alias("postcodes")
    )
    medians = exact_quantiles(offers, cell_keys, "preis_qm_kalt", {"median_price": 0.5})
    return medians.withColumnRenamed("row_count", "offers").join(
        postcode_counts, cell_keys
    )


def nearest_postcode_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the postcode centre nearest to each offer. A mismatch suggests an incorrect postcode or coordinates."""
    centres = read_table(spark, data_dir, "postcode_geo").filter(
        is_valid_coordinate("latitude", "longitude")
    )
    offers = _select_points(read_table(spark, data_dir, "rental"), "postcode")
    return with_nearest_landmark(
        offers, centres.withColumnRenamed("postcode", "id")
    ).select(
        col("id").alias("rental_id"),
        "postcode",
        col("landmark_id").alias("nearest_postcode"),
        "distance_km",
        (col("landmark_id") == col("postcode")).alias("agrees"),
    )


def comparable_offers(
    spark: SparkSession, data_dir: str, count: int = 5, within_km: float = 2.0
) -> DataFrame:
    """Compare each offer's price per square metre with the mean of its nearest neighbours with the same room count."""
    offers = _select_points(
        filter_valid_prices(read_table(spark, data_dir, "rental")),
        "num_rooms",
        "preis_qm_kalt",
    )
    price_sum = aggregate(
        "neighbours.preis_qm_kalt", lit(0.0), lambda total, price: total + price
    )
    return (
        with_nearest_neighbours(
            offers, ["num_rooms"], count, within_km, carry="preis_qm_kalt"
        )
        .withColumn("comparable_price", try_divide(price_sum, size("neighbours")))
        .select(
            col("id").alias("rental_id"),
            size("neighbours").alias("comparables"),
            "comparable_price",
            array_max("neighbours.distance_km").alias("farthest_km"),
            (col("preis_qm_kalt") / col("comparable_price")).alias("price_ratio"),
        )
    )


def dense_offer_areas(
    spark: SparkSession, data_dir: str, fewest_offers: int = 3
) -> DataFrame:
    """Cluster dense 0.01-degree grid cells that share a side or corner into contiguous areas.

    Each area is identified by its southernmost cell, with ties going to the westernmost.
    """
    cells = checkpoint(
        _with_grid_cells(
            filter_valid_coordinates(read_table(spark, data_dir, "rental")),
            DENSITY_ZOOM,
        )
        .groupBy("cell_y", "cell_x")
        .agg(F.count("*").alias("offers"))
        .filter(col("offers") >= fewest_offers)
        .withColumn(
            "node", col("cell_y").cast("bigint") * _CELLS_PER_ROW + col("cell_x")
        )
    )
    neighbour_id = explode(
        array(*(col("node") + offset for offset in _NEIGHBOUR_CELL_OFFSETS))
    )
    dense_cell_ids = cells.select(col("node").alias("other"))
    labelled_cells = with_component(
        cells,
        cells.select("node", neighbour_id.alias("other")).join(
            dense_cell_ids, "other", "left_semi"
        ),
    )
    areas = labelled_cells.groupBy("component").agg(
        min_by("cell_y", "node").alias("area_y"),
        min_by("cell_x", "node").alias("area_x"),
        F.count("*").alias("area_cells"),
        F.sum("offers").alias("area_offers"),
    )
    return lookup_join(labelled_cells, areas, ["component"]).drop("component", "node")


def _select_points(rental: DataFrame, *columns: str) -> DataFrame:
    return (
        filter_valid_coordinates(rental)
        .select(*_POINT_COLUMN_MAP, *columns)
        .withColumnsRenamed(_POINT_COLUMN_MAP)
    )


def _with_grid_cells(offers: DataFrame, *zoom_levels: int) -> DataFrame:
    """Return one row per offer and zoom level, adding `cells_per_degree`, `cell_y` and `cell_x`."""
    zoom = col("cells_per_degree")
    exploded = offers.withColumn("cells_per_degree", explode(lit(list(zoom_levels))))
    return exploded.withColumns(
        {
            "cell_y": grid_cell("geo_latitude", zoom),
            "cell_x": grid_cell("geo_longitude", zoom),
        }
    )
