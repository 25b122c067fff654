"""Models trained on bookings made before a cutoff date and used to score the rest.

All features have low cardinality, so training data is pre-aggregated by features and label.
Fitting on these weighted rows gives the same model as fitting on individual bookings, without
scanning the fact table on every optimiser iteration. Features are hashed rather than indexed,
which needs no vocabulary and handles unseen or missing values.

Each job publishes its MLlib pipeline as ``model`` and scores with the reloaded copy.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstand.functions.measures import has_incident, is_completed, is_lost
from kickstand.operators import dimensions
from kickstand.plans.models.pipelines import add_columns_stage, save_and_reload
from kickstand.session import checkpoint_rows
from kickstand.sources.store import Store
from kickstand.sources.tables import Source, open_tables

# Bookings made before this date are used for training; the rest are scored.
SCORING_START_DATE_KEY = 20250101

NUM_HASH_FEATURES = 2**14
MAX_ITERATIONS = 30


def _log_bucket_sql(expression: str) -> str:
    """Return SQL that buckets a count on a log scale, treating negatives and nulls as zero."""
    return f"round(ln(1D + greatest({expression}, 0)), 1)"


# Feature name to SQL expression. Strings and booleans are categorical; doubles are numeric.
# Missing motorcycle attributes are imputed as a typical scooter: 125 cc, model year 2020.
LOSS_FEATURES = {
    "days_ahead": _log_bucket_sql("datediff(pickup_date, booking_date)"),
    "channel": "string(channel_id)",
    "payment": "string(payment_method_id)",
    "promoted": "promo_id IS NOT NULL",
    "tourist": "is_tourist",
}
INCIDENT_FEATURES = {
    "length": _log_bucket_sql("rental_days"),
    "engine": _log_bucket_sql("coalesce(engine_cc, 125)"),
    "province": "string(pickup_province_id)",
    "tourist": "is_tourist",
}
RATE_FEATURES = {
    "length": _log_bucket_sql("rental_days"),
    "engine": _log_bucket_sql("coalesce(engine_cc, 125)"),
    "vintage": "double(coalesce(model_year, 2020)) - 2020",
    "season": "string(pickup_date_key div 100 % 100)",
    "province": "string(pickup_province_id)",
}


def lost_booking_model(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    cutoff: int = SCORING_START_DATE_KEY,
) -> DataFrame:
    """Predict at booking time how likely each booking is to end as a cancellation or no-show.

    ``lost`` is the actual outcome, or null while the booking is still open.
    """
    tables = open_tables(spark, source)
    bookings = dimensions.with_customer(tables["fact_rental"], tables, how="left")
    bookings = dimensions.with_dates(bookings, tables, "booking", "pickup", how="left")
    bookings = bookings.withColumn(
        "outcome", F.when(is_lost() | is_completed(), is_lost())
    )
    scores = _train_and_score(bookings, LOSS_FEATURES, cutoff, Store(spark, out_dir))
    return scores.toDF("rental_id", "lost", "lost_probability")


def incident_risk_model(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    cutoff: int = SCORING_START_DATE_KEY,
) -> DataFrame:
    """Score each completed rental's risk of damage or fines using features known at pickup."""
    tables = open_tables(spark, source)
    bookings = dimensions.with_customer(
        tables["fact_rental"].where(is_completed()), tables, "left"
    )
    bookings = dimensions.with_motorcycle(bookings, tables, how="left")
    bookings = dimensions.with_branch(bookings, tables, "pickup", how="left")
    bookings = bookings.withColumn("outcome", has_incident())
    scores = _train_and_score(
        bookings, INCIDENT_FEATURES, cutoff, Store(spark, out_dir)
    )
    return scores.toDF("rental_id", "has_incident", "incident_probability")


def daily_rate_model(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    cutoff: int = SCORING_START_DATE_KEY,
) -> DataFrame:
    """Predict the daily rate from motorcycle, duration, season and location to detect mispricing.

    Surcharges and discounts are multiplicative, so the regression is fitted on the log of the
    rate. Free rentals are excluded. ``predicted_rate`` is null if there is no training data.
    """
    tables = open_tables(spark, source)
    paid_rentals = tables["fact_rental"].where("daily_rate > 0")
    bookings = dimensions.with_motorcycle(paid_rentals, tables, how="left")
    bookings = dimensions.with_branch(bookings, tables, "pickup", how="left")
    train_df, scoring_df = _split_at_cutoff(
        bookings, RATE_FEATURES, "daily_rate", cutoff
    )

    weighted_df = checkpoint_rows(
        train_df.groupBy(*RATE_FEATURES).agg(
            F.avg(F.ln("daily_rate")).alias("label"), F.count("*").alias("weight")
        )
    )
    min_label, max_label = weighted_df.agg(F.min("label"), F.max("label")).first()
    if min_label is None:
        stages, rate_sql = [], "CAST(NULL AS double)"
    else:
        regression = LinearRegression(
            weightCol="weight", regParam=1e-4, maxIter=MAX_ITERATIONS
        )
        hasher = _build_feature_hasher(RATE_FEATURES)
        stages = [hasher, regression.fit(hasher.transform(weighted_df))]
        # Clamp to the label range so an outlier engine size or year can't give an infinite price.
        rate_sql = f"exp(least(greatest(prediction, {min_label!r}D), {max_label!r}D))"
    model = PipelineModel([*stages, add_columns_stage(f"{rate_sql} AS predicted_rate")])
    scored = save_and_reload(model, Store(spark, out_dir)).transform(scoring_df)
    return scored.select("rental_id", "daily_rate", "predicted_rate")


def _train_and_score(
    bookings: DataFrame, features: Mapping[str, str], cutoff: int, store: Store
) -> DataFrame:
    """Fit a logistic regression; return ``rental_id``, boolean ``outcome`` and its probability.

    If the training data has only one class, the model predicts the constant positive rate, or
    zero if there are no labelled rows.
    """
    train_df, scoring_df = _split_at_cutoff(bookings, features, "outcome", cutoff)
    weighted_df = checkpoint_rows(
        train_df.where("outcome IS NOT NULL")
        .groupBy(*features, F.col("outcome").cast("double").alias("label"))
        .agg(F.count("*").alias("weight"))
    )
    (positive_rate,) = weighted_df.selectExpr(
        "coalesce(sum(label * weight) / sum(weight), 0D)"
    ).first()
    if 0 < positive_rate < 1:
        regression = LogisticRegression(
            weightCol="weight", regParam=2e-3, maxIter=MAX_ITERATIONS
        )
        hasher = _build_feature_hasher(features)
        stages = [hasher, regression.fit(hasher.transform(weighted_df))]
        probability = vector_to_array(F.col("probability"))[1]
    else:
        stages = [add_columns_stage(f"{positive_rate}D AS probability")]
        probability = F.col("probability")
    scored = save_and_reload(PipelineModel(stages), store).transform(scoring_df)
    return scored.select("rental_id", "outcome", probability)


def _split_at_cutoff(
    bookings: DataFrame, features: Mapping[str, str], target: str, cutoff: int
) -> tuple[DataFrame, DataFrame]:
    """Split bookings at the cutoff into training and scoring sets of id, target and features."""
    columns = [
        "rental_id",
        target,
        *[f"{sql} AS {name}" for name, sql in features.items()],
    ]
    is_before_cutoff = F.col("booking_date_key") < cutoff
    train_df = bookings.where(is_before_cutoff)
    scoring_df = bookings.where(~is_before_cutoff)
    return train_df.selectExpr(*columns), scoring_df.selectExpr(*columns)


def _build_feature_hasher(features: Mapping[str, str]) -> FeatureHasher:
    return FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=NUM_HASH_FEATURES
    )
