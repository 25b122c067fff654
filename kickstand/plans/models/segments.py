"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstand.functions.measures import is_completed
from kickstand.operators.dimensions import with_dates
from kickstand.plans.models.pipelines import add_columns_stage, save_model
from kickstand.session import checkpoint_rows
from kickstand.sources.store import Store
from kickstand.sources.tables import Source, open_tables

RFM_COLUMNS = ("recency_days", "bookings", "total_spent_eur")


def customer_clusters(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    num_segments: int = 5,
) -> DataFrame:
    """Segment customers with k-means on their completed bookings, for loyalty and upselling.

    Recency is measured from the latest completed booking across all customers. The RFM features
    are log-transformed and standardised so that neither spend nor a few very large accounts
    dominate. The scaling stages and cluster centres are published as the ``model`` pipeline.
    """
    tables = open_tables(spark, source)
    totals = checkpoint_rows(
        with_dates(tables["fact_rental"].where(is_completed()), tables, "booking")
        .groupBy("customer_id")
        .agg(
            F.max("booking_date").alias("last_booked"),
            F.count("*").alias("bookings"),
            F.sum("total_amount").alias("total_spent_eur"),
        )
    )
    (reference_date,) = totals.agg(F.max("last_booked")).first()
    recency = F.datediff(F.lit(reference_date), "last_booked")
    customers = totals.withColumn("recency_days", recency).select(
        "customer_id", *RFM_COLUMNS
    )

    stages = _fit_scaling_stages(customers)
    if stages:
        kmeans = KMeans(
            k=num_segments, predictionCol="segment", seed=1, maxIter=40, tol=0.01
        )
        stages.append(kmeans.fit(PipelineModel(stages).transform(customers)))
    model = PipelineModel(stages or [add_columns_stage("0 AS segment")])
    save_model(model, Store(spark, out_dir))
    return model.transform(customers).select(*customers.columns, "segment")


def _fit_scaling_stages(customers: DataFrame) -> list[Transformer]:
    """Fit stages that log-transform and standardise the RFM columns into ``features``.

    Zero-variance columns are excluded. Returns no stages if every column is constant.
    """
    log_exprs = {column: f"ln(1D + greatest({column}, 0))" for column in RFM_COLUMNS}
    stats = customers.selectExpr(
        *[
            f"struct(avg({expr}), stddev_pop({expr}), min({expr}) < max({expr}))"
            for expr in log_exprs.values()
        ]
    ).first()
    scaled_exprs = {
        f"scaled_{column}": f"({expr} - {mean!r}D) / {stddev!r}D"
        for (column, expr), (mean, stddev, has_variance) in zip(
            log_exprs.items(), stats
        )
        if has_variance
    }
    if not scaled_exprs:
        return []
    return [
        add_columns_stage(*[f"{sql} AS {name}" for name, sql in scaled_exprs.items()]),
        VectorAssembler(inputCols=list(scaled_exprs), outputCol="features"),
    ]
