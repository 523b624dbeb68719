"""How likely is a listing to end with a completed claim?

A logistic regression (Spark ML, trained distributed) on the listing's own
columns: food type, meal type, provider type and location as
categories, quantity and expiry calendar features as numbers with missing
flags. The label is 1 when the listing has a claim with status exactly
'Completed'. Listings whose food_id is divisible by 10 are held out: never
trained on, and used to report log loss and calibration against always
predicting the training base rate. The fitted pipeline is saved with its
training date and held-out metrics; every listing is scored.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foodflow.operators.rollup import listing_claims
from foodflow.session import work_path
from foodflow.sources.store import input_fingerprint
from foodflow.sources.tables import Source, job

CATEGORICAL = ["food_type", "meal_type", "provider_type", "location"]
EPS = 1e-15


def features(listings: DataFrame, *kept: Column) -> DataFrame:
    """Model inputs from a listing's own columns (never its key or its claims), beside the columns ``kept``."""
    q = F.col("quantity").cast("double")
    d = F.col("expiry_date")
    out = listings.select(
        "food_id",
        *kept,
        *[F.coalesce(F.col(c), F.lit("\u0000null")).alias(c) for c in CATEGORICAL],
        F.coalesce(q, F.lit(0.0)).alias("qty"),
        F.log1p(F.greatest(F.coalesce(q, F.lit(0.0)), F.lit(0.0))).alias("log_qty"),
        q.isNull().cast("double").alias("qty_missing"),
        F.coalesce(F.month(d), F.lit(0)).cast("string").alias("expiry_month"),
        F.coalesce(F.weekday(d), F.lit(7)).cast("string").alias("expiry_weekday"),
        d.isNull().cast("double").alias("expiry_missing"),
    )
    return out


REG_PARAMS = [1e-3, 1e-2, 1e-1, 1.0]

#: Features that the hashed locations share.
LOCATION_FEATURES = 1 << 12


def _encoder() -> Pipeline:
    """One-hot categories (one indexing pass for all of them) plus the numeric columns.

    Locations can have any number of spellings, so they are hashed and never listed.
    """
    cats = [c for c in CATEGORICAL if c != "location"] + ["expiry_month", "expiry_weekday"]
    hashed = FeatureHasher(inputCols=["location"], outputCol="location_v", numFeatures=LOCATION_FEATURES)
    idx = StringIndexer(inputCols=cats, outputCols=[f"{c}_i" for c in cats], handleInvalid="keep")
    ohe = OneHotEncoder(inputCols=[f"{c}_i" for c in cats], outputCols=[f"{c}_v" for c in cats], handleInvalid="keep")
    asm = VectorAssembler(
        inputCols=[f"{c}_v" for c in cats] + ["location_v", "qty", "log_qty", "qty_missing", "expiry_missing"], outputCol="features"
    )
    return Pipeline(stages=[idx, ohe, hashed, asm])


def _tuned() -> TrainValidationSplit:
    """Pick the L2 strength by validation log loss on a split of the training rows.

    When the columns carry little signal the strongest penalty wins and the
    model falls back to the base rate instead of fitting noise. The candidate
    fits run side by side.
    """
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100)
    grid = ParamGridBuilder().addGrid(lr.regParam, REG_PARAMS).build()
    evaluator = MulticlassClassificationEvaluator(labelCol="label", metricName="logLoss")
    return TrainValidationSplit(
        estimator=lr, estimatorParamMaps=grid, evaluator=evaluator, trainRatio=0.8, seed=7, parallelism=len(REG_PARAMS)
    )


def labelled(src: Source) -> DataFrame:
    return features(listing_claims(src.food_listings, src.claims), (F.col("n_completed") > 0).cast("double").alias("label"))


def _log_loss(p, y):
    p = F.least(F.greatest(p, F.lit(EPS)), F.lit(1 - EPS))
    return -(y * F.log(p) + (1 - y) * F.log(1 - p))


@dataclass(frozen=True)
class TrainedModel:
    """A fitted completion model: scores for every listing, its metrics, and where it was saved."""

    scores: DataFrame
    metrics: DataFrame
    location: str


@job
def completion_model(src: Source) -> DataFrame:
    """Train on listings whose food_id is not divisible by 10, save the model and
    its held-out metrics, and return p_completed for every listing."""
    return train_completion_model(src).scores


def train_completion_model(src: Source) -> TrainedModel:
    """Fit, evaluate on the held-out listings, save, and score every listing."""
    spark = src.spark
    data = labelled(src).persist(StorageLevel.MEMORY_AND_DISK)
    held_out = (F.col("food_id") % 10) == 0
    train = data.where(~held_out)
    encoder = _encoder().fit(train)
    encoded = encoder.transform(train).select("label", "features").persist(StorageLevel.MEMORY_AND_DISK)
    model = PipelineModel(stages=[encoder, _tuned().fit(encoded).bestModel])
    encoded.unpersist()
    scored = model.transform(data).select(
        "food_id", "label", vector_to_array("probability")[1].alias("p_completed")
    ).persist(StorageLevel.MEMORY_AND_DISK)

    base_rate = train.agg(F.avg("label")).scalar()
    metrics = scored.where(held_out).agg(
        F.count(F.lit(1)).alias("n_holdout"),
        F.avg(_log_loss(F.col("p_completed"), F.col("label"))).alias("holdout_log_loss"),
        F.avg(_log_loss(base_rate, F.col("label"))).alias("baseline_log_loss"),
        F.avg("p_completed").alias("holdout_mean_p"),
        F.avg("label").alias("holdout_label_mean"),
    ).select(
        F.lit(dt.datetime.now(dt.timezone.utc).date()).alias("trained_on"),
        base_rate.alias("train_base_rate"),
        "*",
    )
    target = work_path(spark, "models", "completion", input_fingerprint(src.food_listings, src.claims), f"attempt={uuid.uuid4().hex}")
    model.write().save(f"{target}/pipeline")
    metrics.write.parquet(f"{target}/metrics")
    scored.unpersist()
    data.unpersist()
    scores = model.transform(features(src.food_listings)).select(
        "food_id", vector_to_array("probability")[1].cast("double").alias("p_completed")
    )
    return TrainedModel(scores=scores, metrics=spark.read.parquet(f"{target}/metrics"), location=target)


def model_metrics(spark, folder: str) -> DataFrame:
    """Metrics of every completion model saved for the tables in ``folder`` (one row per training run)."""
    src = Source(spark, folder)
    root = work_path(spark, "models", "completion", input_fingerprint(src.food_listings, src.claims))
    return spark.read.option("recursiveFileLookup", "false").parquet(f"{root}/attempt=*/metrics")
