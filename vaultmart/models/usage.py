"""Models of yearly subscriber usage: segmentation and forecasting."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    exp,
    least,
    lit,
    log,
    log1p,
    try_divide,
    when,
)

from vaultmart.session import cached, checkpointed, run_concurrently
from vaultmart.sources.tables import YEAR

# Upper bound for the mean of 32-bit byte counts.
MAX_MEAN_BYTES = 2.0**31


def cluster_usage(
    traffic: DataFrame, num_clusters: int = 4, num_runs: int = 3
) -> DataFrame:
    """Run k-means on each subscriber's log-transformed yearly mean upload and download.

    K-means can converge to a poor local optimum, so the best of `num_runs` fits is kept.
    """
    points = checkpointed(
        traffic.filter(
            "user_id IS NOT NULL AND bytes_sent >= 0 AND bytes_received >= 0"
        )
        .groupBy("user_id", YEAR)
        .agg(
            log1p(avg("bytes_sent")).alias("log_sent"),
            log1p(avg("bytes_received")).alias("log_received"),
        )
    )
    if points.isEmpty():
        return points.withColumn("segment", lit(0))
    points = points.withColumn(
        "features", array_to_vector(array("log_sent", "log_received"))
    )
    with cached(points.select("features")) as features:
        models = run_concurrently(
            traffic.sparkSession,
            lambda seed: KMeans(k=num_clusters, seed=seed, maxIter=100, tol=0.005).fit(
                features
            ),
            range(num_runs),
        )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.setPredictionCol("segment").transform(points).drop("features")


def forecast_received_bytes(traffic: DataFrame, year: int) -> DataFrame:
    """Forecast mean received bytes in `year` for subscribers with downloads in the previous year.

    A yearly mean is a noisy estimate of a subscriber's usage. A linear regression, trained only
    on years before `year`, predicts the change in the log mean from more stable features: mean
    log bytes received, both yearly and cumulative, and mean log bytes sent. Falls back to the
    previous year's mean only if no subscriber has two consecutive years to train on.
    """
    received = when(col("bytes_received") > 0, col("bytes_received"))
    sent = when(col("bytes_sent") > 0, col("bytes_sent"))
    yearly_usage = (
        traffic.filter(col("user_id").isNotNull())
        .groupBy("user_id", YEAR)
        .agg(
            avg("bytes_received").cast("float").alias("last_avg"),
            count(received).alias("records"),
            avg(log(received)).alias("typical"),
            avg(log(sent)).alias("typical_sent"),
        )
    )
    user_window = Window.partitionBy("user_id").orderBy(YEAR)
    cumulative_count = F.sum("records").over(user_window)
    lifetime_mean_log, mean_year = (
        try_divide(
            F.sum(col(name) * col("records")).over(user_window), cumulative_count
        )
        for name in ("typical", YEAR)
    )
    log_mean = log("last_avg")
    features = array(
        log_mean,
        col("typical") - log_mean,
        lifetime_mean_log - log_mean,
        coalesce(col("typical") - col("typical_sent"), lit(0)),
        log("records"),
        col(YEAR) - mean_year,
        col(YEAR) - year,
    )
    next_year_avg = F.max("last_avg").over(user_window.rangeBetween(1, 1))
    examples = checkpointed(
        yearly_usage.withColumns({"actual_avg": next_year_avg, "x": features})
        .select("user_id", YEAR, "last_avg", "actual_avg", "x")
        .filter((col("last_avg") > 0) & (col(YEAR) < year))
    ).withColumn("features", array_to_vector(col("x")))

    history_df = examples.filter((col(YEAR) < year - 1) & (col("actual_avg") > 0))
    scoring_df = examples.filter(col(YEAR) == year - 1)
    forecast = col("last_avg").cast("double")
    if not history_df.isEmpty():
        train_df = history_df.withColumn("label", log("actual_avg") - log_mean)
        scoring_df = (
            LinearRegression(regParam=0.001, solver="normal")
            .fit(train_df)
            .transform(scoring_df)
        )
        forecast = least(forecast * exp("prediction"), lit(MAX_MEAN_BYTES))
    return scoring_df.select(
        "user_id", "last_avg", "actual_avg", forecast.alias("predicted_avg")
    )
