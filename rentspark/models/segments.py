"""Market segmentation by k-means clustering on area, number of rooms and price."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    floor,
    lit,
    sqrt,
    stddev_pop,
    when,
)

from rentspark.functions.columns import all_of
from rentspark.session import checkpoint, resolve_output_dir
from rentspark.sinks.feeds import write_report
from rentspark.sources.tables import read_table

# Feature columns and their valid ranges.
FEATURE_RANGES = {"area": (10, 400), "num_rooms": (1, 12), "preis_qm_kalt": (2, 60)}

_GRID_STEPS = 128


def market_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, segments: int = 6
) -> DataFrame:
    """Assign each valid offer to a segment, with its distance from the segment centroid in standard deviations.

    Also writes a report of each segment's size and centroid in the original units.
    """
    is_valid = all_of(
        col(name).between(*bounds) for name, bounds in FEATURE_RANGES.items()
    )
    offers_df = (
        read_table(spark, data_dir, "rental")
        .filter(is_valid)
        .select("rental_id", *FEATURE_RANGES)
    )
    stddevs = _standard_deviations(offers_df)
    clustered_df = _assign_segments(offers_df, stddevs, segments)

    means = [avg(name).alias(f"mean_{name}") for name in FEATURE_RANGES]
    centroids_df = clustered_df.groupBy("segment").agg(
        count("*").alias("offers"), *means
    )
    centroids_df = write_report(
        centroids_df, resolve_output_dir(spark, output_dir), "market_segments"
    )
    distance = sqrt(
        sum(
            ((col(name) - col(f"mean_{name}")) / stddev) ** 2
            for name, stddev in stddevs.items()
        )
    )
    # Safe to broadcast: there is only one centroid per segment.
    return clustered_df.join(broadcast(centroids_df), "segment").select(
        "rental_id", "segment", distance.alias("distance")
    )


def _standard_deviations(offers_df: DataFrame) -> dict[str, float]:
    """Return the population standard deviation of each feature, or 1 for a constant feature."""
    stddevs = [
        when(F.min(name) < F.max(name), stddev_pop(name)).otherwise(1.0).alias(name)
        for name in FEATURE_RANGES
    ]
    return offers_df.agg(*stddevs).first().asDict()


def _assign_segments(
    offers_df: DataFrame, stddevs: dict[str, float], segments: int
) -> DataFrame:
    """Add `segment` using k-means fitted on weighted cells of a fine grid, so training scans the offers only once."""
    bins = [
        floor(col(name) / ((high - low) / _GRID_STEPS))
        for name, (low, high) in FEATURE_RANGES.items()
    ]
    means = [avg(name).alias(name) for name in FEATURE_RANGES]
    cells_df = checkpoint(
        offers_df.groupBy(*bins)
        .agg(count("*").alias("weight"), *means)
        .select("weight", *FEATURE_RANGES)
    )
    if cells_df.count() < 2:
        return offers_df.withColumn("segment", lit(0))
    features = array_to_vector(
        array(*(col(name) / stddev for name, stddev in stddevs.items()))
    )
    kmeans = KMeans(
        k=segments,
        weightCol="weight",
        predictionCol="segment",
        maxIter=40,
        tol=5e-3,
        seed=1,
    )
    return kmeans.fit(cells_df.withColumn("features", features)).transform(
        offers_df.withColumn("features", features)
    )
