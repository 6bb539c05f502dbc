"""Test models for holdout accuracy and data leakage. Inline test rows are synthetic."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, expr, when

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    create_staged_df,
)
from vaultmart.functions.casts import to_label
from vaultmart.models import expected_sql, queries
from vaultmart.models.anomalies import score_payments
from vaultmart.models.churn import build_churn_examples, score_churn
from vaultmart.models.issues import predict_services
from vaultmart.models.usage import forecast_received_bytes
from vaultmart.session import run_concurrently
from vaultmart.sources.feeds import BILLING, ISSUE, PAYMENT, TRAFFIC, read_typed
from vaultmart.sources.tables import YEAR

# Per model: SQL for the expected rows (excluding the prediction) and a predicate for valid predictions.
EXPECTED = {
    queries.issue_service_classifier: (
        expected_sql.ISSUES_TO_LABEL,
        "predicted_service != ''",
    ),
    queries.subscriber_churn_scores: (
        expected_sql.CHURN_OUTCOMES,
        "churn_score BETWEEN 0 AND 1",
    ),
    queries.traffic_usage_segments: (
        expected_sql.USAGE_LEVELS,
        "segment BETWEEN 0 AND 3",
    ),
    queries.traffic_next_year_forecast: (
        expected_sql.LAST_TWO_MEANS,
        "predicted_avg > 0 AND predicted_avg < 1e10",
    ),
}


@pytest.fixture(scope="module")
def large_dir(samples) -> str:
    return str(samples / "sf0.1")


@pytest.mark.parametrize("query", EXPECTED)
def test_expected_rows_have_valid_predictions(spark, data_dirs, query):
    sql, valid_predicate = EXPECTED[query]

    def check(data_dir: str) -> None:
        result = query(spark, data_dir)
        assert_matches_sql(result.drop(result.columns[-1]), data_dir, sql)
        assert result.where(~expr(valid_predicate).eqNullSafe(True)).isEmpty()

    run_concurrently(spark, check, data_dirs)


def test_classifier_beats_majority_baseline_without_label_leakage(spark, large_dir):
    issues = read_typed(spark, large_dir, ISSUE)
    train_labels = issues.where(col(YEAR) < 2020).select(to_label("service")).dropna()
    majority_class = Counter(row[0] for row in train_labels.collect()).most_common(1)[
        0
    ][0]
    predictions = predict_services(issues, 2020)
    holdout = predictions.toPandas().dropna(subset="actual_service")
    accuracy = (holdout.predicted_service == holdout.actual_service).mean()
    assert accuracy >= (holdout.actual_service == majority_class).mean() + 0.2

    masked_issues = issues.withColumn("service", when(col(YEAR) < 2020, col("service")))
    columns = "end_time", "title", "predicted_service"
    assert collect_sorted_rows(
        predict_services(masked_issues, 2020), *columns
    ) == collect_sorted_rows(predictions, *columns)


def test_churn_scores_rank_churners_higher_without_leakage(spark, large_dir):
    feeds = [read_typed(spark, large_dir, feed) for feed in (BILLING, PAYMENT, ISSUE)]
    # Late-arriving charges for an earlier December still determine which users become examples.
    prior_december_filter = "billing_period % 100 = 12 AND billing_period < 202000"
    masked_feeds = [
        feeds[0].where(f"period_year < 2020 OR {prior_december_filter}"),
        *(feed.where("period_year < 2020") for feed in feeds[1:]),
    ]
    scores, masked_scores = (
        score_churn(build_churn_examples(*inputs), 2012, 2019)
        .toPandas()
        .sort_values("user_id")
        for inputs in (feeds, masked_feeds)
    )
    churned, retained = (
        scores.churn_score[scores.churned == label].to_numpy()
        for label in (True, False)
    )
    roc_auc = (np.sign(churned[:, None] - retained).mean() + 1) / 2
    assert roc_auc >= 0.6
    np.testing.assert_allclose(masked_scores.churn_score, scores.churn_score, atol=1e-6)


def test_usage_segments_are_compact_clusters(spark, large_dir):
    result = queries.traffic_usage_segments(spark, large_dir).toPandas()
    points = result[["log_sent", "log_received"]].to_numpy()
    segments = result.segment.to_numpy()
    assert set(segments) == {0, 1, 2, 3}
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(4)]
    )
    nearest = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == segments).mean() >= 0.98
    assert ((points - centroids[segments]) ** 2).sum() <= points.var(
        axis=0
    ).sum() * len(points) / 5


def test_forecast_beats_naive_baseline_without_leakage(spark, large_dir):
    traffic = read_typed(spark, large_dir, TRAFFIC)
    forecast, masked_forecast = (
        forecast_received_bytes(df, 2020).toPandas().sort_values("user_id")
        for df in (traffic, traffic.where(col(YEAR) < 2020))
    )
    holdout = forecast[forecast.actual_avg > 0]
    error, naive_error = (
        (np.log(prediction / holdout.actual_avg) ** 2).mean()
        for prediction in (holdout.predicted_avg, holdout.last_avg)
    )
    assert error < naive_error
    np.testing.assert_allclose(
        masked_forecast.predicted_avg, forecast.predicted_avg, rtol=1e-6
    )


@pytest.mark.parametrize("users", [1, 5])
def test_forecast_fits_small_training_sets(spark, users):
    traffic = spark.range(2 * users).selectExpr(
        "id div 2 AS user_id",
        f"int(2018 + id % 2) AS {YEAR}",
        "1 AS bytes_sent",
        "int((100 + id div 2) * (1 + id % 2)) AS bytes_received",
    )
    forecast = forecast_received_bytes(traffic, 2020).toPandas()
    np.testing.assert_allclose(forecast.predicted_avg, 2 * forecast.last_avg, rtol=0.01)


def test_all_known_subscriber_payments_have_anomaly_scores(spark, data_dirs):
    def check(data_dir: str) -> None:
        scores = queries.payment_anomaly_scores(spark, data_dir)
        payments = scores.select(*PAYMENT.typed_columns, YEAR, "copies")
        assert_matches_sql(payments, data_dir, expected_sql.PAYMENTS_TO_SCORE)
        assert scores.where(
            ~col("anomaly_score").between(0, 1e6).eqNullSafe(True)
        ).isEmpty()

    run_concurrently(spark, check, data_dirs)


def test_injected_anomalies_score_highest_with_expected_reason(spark):
    def build_payment(user_id: int, month: int, **overrides) -> dict:
        period = f"{2015 + month // 12}-{month % 12 + 1:02}"
        defaults = {
            "user_id": user_id,
            "pay_doc_type": "CARD",
            "pay_doc_num": str(month),
            "billing_period": period,
            "pay_date": f"{period}-{20 + month % 5}",
            "amount": str(10**user_id + month % 3),
        }
        return defaults | overrides

    normal_payments = [
        build_payment(user_id, month) for user_id in (2, 3, 4) for month in range(36)
    ]
    anomalies = [
        *[build_payment(2, 40, amount="10000")] * 5,
        build_payment(3, 41, pay_date="2020-12-01"),
        build_payment(4, 42, pay_doc_type="CASH"),
    ]
    payments = PAYMENT.typed(
        create_staged_df(spark, PAYMENT, *normal_payments, *anomalies)
    )
    scores = score_payments(payments, BILLING.typed(create_staged_df(spark, BILLING)))
    top_anomalies = (
        scores.orderBy(desc("anomaly_score"))
        .select("pay_doc_num", "main_reason")
        .head(3)
    )
    assert_same_rows(
        top_anomalies, [(40, "amount"), (41, "timing"), (42, "document_type")]
    )
