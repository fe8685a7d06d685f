"""Chance that a booking will be cancelled, from what is known when it is made."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.functions.outcomes import is_cancelled

KNOWN = ("hour", "weekday", "vehicle_type", "pickup_zone", "drop_zone")


def known_when_booked(clean: DataFrame) -> DataFrame:
    """The columns that a prediction may use, and the outcome."""
    return clean.where("booking_date is not null").select(
        "booking_id", "booking_date", F.coalesce(is_cancelled(F.col("status")), F.lit(False)).alias("cancelled"),
        F.col("hour_of_day").cast("string").alias("hour"), F.weekday("booking_date").cast("string").alias("weekday"),
        "vehicle_type", "pickup_zone", "drop_zone")


def fit_cancel_risk(bookings: DataFrame, penalty: float = 0.002) -> PipelineModel:
    """A logistic regression with one weight per value of each known column.

    The penalty holds back values with few bookings. Values that are missing or
    that training hasn't seen share a weight of their own."""
    numbers, flags = [f"{c}_number" for c in KNOWN], [f"{c}_flags" for c in KNOWN]
    steps = [StringIndexer(inputCols=list(KNOWN), outputCols=numbers, handleInvalid="keep"),
             OneHotEncoder(inputCols=numbers, outputCols=flags, dropLast=False),
             VectorAssembler(inputCols=flags, outputCol="features"),
             LogisticRegression(labelCol="label", regParam=penalty, standardization=False)]
    return Pipeline(stages=steps).fit(bookings.withColumn("label", F.col("cancelled").cast("double")))


def cancel_risk(model: PipelineModel, bookings: DataFrame) -> DataFrame:
    return model.transform(bookings).select(
        "booking_id", "booking_date", "cancelled", vector_to_array("probability")[1].alias("cancel_probability"))


def log_loss(scored: DataFrame, constant: float) -> DataFrame:
    """Mean log loss of the scores, beside that of always predicting ``constant``."""
    def loss(p):
        held = F.least(F.greatest(p, F.lit(1e-15)), F.lit(1 - 1e-15))
        return F.avg(-F.log(F.when(F.col("cancelled"), held).otherwise(1 - held)))

    return scored.agg(F.count("*").alias("bookings"), loss(F.col("cancel_probability")).alias("log_loss"),
                      loss(F.lit(constant)).alias("constant_log_loss"))
