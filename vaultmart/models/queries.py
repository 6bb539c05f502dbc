"""Jobs that train and apply each model on a directory of feeds."""

from pyspark.sql import DataFrame, SparkSession

from vaultmart.functions.periods import HISTORY_YEARS
from vaultmart.models.anomalies import score_payments
from vaultmart.models.churn import build_churn_examples, score_churn
from vaultmart.models.issues import predict_services
from vaultmart.models.usage import forecast_received_bytes, cluster_usage
from vaultmart.sources.feeds import BILLING, ISSUE, PAYMENT, TRAFFIC, read_typed

FIRST_YEAR = HISTORY_YEARS[0]
LAST_YEAR = HISTORY_YEARS[-1]


def issue_service_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the service of the last year's issues and any unlabeled issues from their text."""
    return predict_services(read_typed(spark, data_dir, ISSUE), LAST_YEAR)


def subscriber_churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each subscriber's churn risk for the last year, alongside the actual outcome."""
    feeds = (read_typed(spark, data_dir, feed) for feed in (BILLING, PAYMENT, ISSUE))
    return score_churn(build_churn_examples(*feeds), FIRST_YEAR, LAST_YEAR - 1)


def traffic_usage_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster subscribers' yearly upload and download levels into four usage segments."""
    return cluster_usage(read_typed(spark, data_dir, TRAFFIC))


def traffic_next_year_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each subscriber's mean received bytes for the last year, alongside the actuals."""
    return forecast_received_bytes(read_typed(spark, data_dir, TRAFFIC), LAST_YEAR)


def payment_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each payment's deviation from the subscriber's usual behavior, for fraud review."""
    payments = read_typed(spark, data_dir, PAYMENT)
    return score_payments(payments, read_typed(spark, data_dir, BILLING))
