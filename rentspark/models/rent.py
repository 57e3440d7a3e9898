"""A hedonic regression model for base rent.

Log price per square metre is modelled as a linear function of size, age, amenities and date, plus a location effect.
Training takes a fixed number of passes over the data, and model size depends only on the number of postcodes.
"""

import math
from itertools import pairwise

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    exp,
    lit,
    log,
    nanvl,
    unix_date,
    when,
    zeroifnull,
)

from rentspark.functions.dates import utc_day
from rentspark.functions.numbers import clamp
from rentspark.models.training import fit, new_model_dir, with_held_out
from rentspark.operators.joins import lookup_join
from rentspark.operators.quantiles import exact_quantiles
from rentspark.schemas import FLAG_COLUMNS
from rentspark.session import cached, resolve_output_dir
from rentspark.sinks.feeds import write_report
from rentspark.sinks.table import Table
from rentspark.sources.tables import read_table

# Ranges of base rent and area that the model supports.
RENT_RANGE = (100.0, 10_000.0)
AREA_RANGE = (10.0, 400.0)

# Bin edges for the construction periods used by rent indices. Years outside these bins are treated as unknown.
_CONSTRUCTION_YEAR_BINS = (1800, 1919, 1946, 1965, 1978, 1991, 2002, 2010, 2100)
_DEFAULT_FLOOR = 2

# Pseudo-counts for shrinkage: a postcode effect is shrunk toward its city effect with the weight of _PRIOR_OFFERS
# offers, and a city effect toward zero with the weight of _PRIOR_POSTCODES postcodes.
_PRIOR_OFFERS = 1.5
_PRIOR_POSTCODES = 0.25
# Clip residuals to a factor of three above or below the prediction to limit the influence of outliers.
_MAX_RESIDUAL = math.log(3)
# Fallback price in euros per square metre, used when the training set is empty.
_DEFAULT_PRICE_PER_SQM = 10


def train_rent_model(
    train_df: DataFrame, postcode_geo_df: DataFrame, model_dir: str
) -> None:
    """Train the model on rental rows and save it to a new directory."""
    pipeline = Pipeline(stages=[LinearRegression(solver="normal", regParam=1e-3)])
    with cached(
        train_df.select(
            "postcode", _feature_vector(), log(_price_per_sqm()).alias("label")
        )
    ) as features_df:
        linear_model = fit(
            pipeline, features_df, untrained=math.log(_DEFAULT_PRICE_PER_SQM)
        )
        linear_model.save(f"{model_dir}/linear")
        location_effects_df = _fit_location_effects(
            linear_model.transform(features_df), postcode_geo_df
        )
        Table(train_df.sparkSession, f"{model_dir}/places").replace(location_effects_df)


def predict_rents(offers_df: DataFrame, model_dir: str) -> DataFrame:
    """Add `predicted_rent`, rounded to cents, using a saved model. Unseen postcodes fall back to their city effect."""
    location_effects_df = Table(offers_df.sparkSession, f"{model_dir}/places").read()
    predictions_df = PipelineModel.load(f"{model_dir}/linear").transform(
        offers_df.select("*", _feature_vector())
    )
    rent = col("area") * exp(col("prediction") + zeroifnull("place_effect"))
    return lookup_join(
        predictions_df, location_effects_df, ["postcode"], "left"
    ).select(
        *offers_df.columns, F.round(clamp(rent, *RENT_RANGE), 2).alias("predicted_rent")
    )


def rent_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on valid rental rows outside the held-out set, then predict the rent for all valid rows.

    Also writes a report comparing the held-out mean absolute error with a baseline of area times median price.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    model_dir = new_model_dir(output_dir, "rent")
    rent, area = col("kaltmiete"), col("area")
    valid_df = read_table(spark, data_dir, "rental").filter(
        rent.between(*RENT_RANGE) & area.between(*AREA_RANGE)
    )
    offers_df = with_held_out(valid_df)
    train_df = offers_df.filter(~col("held_out"))
    train_rent_model(train_df, read_table(spark, data_dir, "postcode_geo"), model_dir)
    predictions_df = predict_rents(offers_df, model_dir)

    median_price = (
        exact_quantiles(train_df, ["held_out"], _price_per_sqm(), {"median": 0.5})
        .select("median")
        .scalar()
    )
    metrics_df = predictions_df.filter("held_out").agg(
        lit(model_dir).alias("model"),
        count("*").alias("held_out_rows"),
        avg(F.abs(col("predicted_rent") - rent)).alias("mean_absolute_error"),
        avg(F.abs(area * median_price - rent)).alias("baseline_error"),
    )
    write_report(metrics_df, output_dir, "rent_model")
    return predictions_df.select("rental_id", "held_out", "kaltmiete", "predicted_rent")


def _price_per_sqm() -> Column:
    return col("kaltmiete") / col("area")


def _feature_vector() -> Column:
    numeric = [
        log("area"),
        clamp(nanvl("num_rooms", lit(1.0)), 1, 12),
        clamp(coalesce("floor_level", lit(_DEFAULT_FLOOR)), -1, 20),
        unix_date(utc_day("loaded_at")) / 365.25,
    ]
    indicators = [
        col("property_type") == "Haus",
        *(col(flag) == 1 for flag in FLAG_COLUMNS),
        *(
            col("energy_building_year").between(start, end - 1)
            for start, end in pairwise(_CONSTRUCTION_YEAR_BINS)
        ),
    ]
    return array_to_vector(
        array(*numeric, *(when(cond, 1).otherwise(0) for cond in indicators))
    ).alias("features")


def _fit_location_effects(
    predictions_df: DataFrame, postcode_geo_df: DataFrame
) -> DataFrame:
    """Estimate location effects as shrunken means of the linear model's residuals, per city and then per postcode."""
    residual = clamp(col("label") - col("prediction"), -_MAX_RESIDUAL, _MAX_RESIDUAL)
    postcodes_df = (
        predictions_df.groupBy("postcode")
        .agg(count("*").alias("offers"), F.sum(residual).alias("excess"))
        .join(postcode_geo_df.select("postcode", "city"), "postcode", "full")
        .fillna({"offers": 0, "excess": 0.0, "city": "unknown"})
    )
    offer_count = col("offers")
    residual_sum = col("excess")
    smoothed_count = offer_count + _PRIOR_OFFERS
    # Each postcode has a weight of at most 1, so a single high-volume postcode cannot dominate the city effect.
    city_effect = F.sum(residual_sum / smoothed_count) / (
        F.sum(offer_count / smoothed_count) + _PRIOR_POSTCODES
    )
    cities_df = postcodes_df.groupBy("city").agg(city_effect.alias("city_effect"))
    location_effect = (
        residual_sum + col("city_effect") * _PRIOR_OFFERS
    ) / smoothed_count
    return lookup_join(postcodes_df, cities_df, ["city"]).select(
        "postcode", location_effect.alias("place_effect")
    )
