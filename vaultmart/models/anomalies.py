"""Anomaly scoring for payments that deviate from the subscriber's usual behavior."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    avg,
    coalesce,
    col,
    count,
    datediff,
    greatest,
    lit,
    log,
    make_date,
    percentile_approx,
    sqrt,
    struct,
    var_pop,
    when,
)

from vaultmart.functions.casts import to_label
from vaultmart.functions.periods import is_year_month, year_of_period
from vaultmart.functions.totals import money_sum
from vaultmart.operators.joins import join_on
from vaultmart.reports.money import USER_MONTH, filter_valid_user_months
from vaultmart.session import checkpointed

# Minimum standard deviation per numeric feature. Without it, any change by a subscriber
# with zero variance would get an infinite score.
MIN_SPREADS = {"amount": 0.1, "share_of_bill": 0.1, "timing": 0.2}
# Weight of the global variance prior, as an equivalent number of the subscriber's own payments.
PRIOR_PAYMENTS = 2


def score_payments(payments: DataFrame, charges: DataFrame) -> DataFrame:
    """Compute `anomaly_score` and `main_reason` for each distinct payment with a `user_id`.

    Four features are profiled per subscriber: the amount, its share of the month's bill, the
    delay from billing month to payment, and the document type. Each payment is compared with
    the subscriber's other payments, so neither it nor its duplicates (counted in `copies`) can
    mask an anomaly. Features are scored in standard deviations; the highest is the anomaly score.
    """
    bills = (
        filter_valid_user_months(charges)
        .groupBy(*USER_MONTH)
        .agg(money_sum("amount").alias("billed"))
    )
    deduped = (
        payments.filter(col("user_id").isNotNull())
        .groupBy(*payments.columns)
        .agg(count("*").alias("copies"))
    )
    features = {f"x_{name}": expr for name, expr in _behavior_features().items()}
    features["kind"] = to_label("pay_doc_type")
    features_df = checkpointed(
        join_on(deduped, bills, USER_MONTH, "left").withColumns(features)
    )

    user_stats = checkpointed(
        features_df.groupBy("user_id").agg(
            count("*").alias("user_payments"),
            *(_moments(f"x_{name}").alias(f"usual_{name}") for name in MIN_SPREADS),
        )
    )
    type_counts = features_df.groupBy("user_id", "kind").agg(
        count("*").alias("kind_payments")
    )
    with_stats = join_on(
        features_df, join_on(type_counts, user_stats, ["user_id"]), ["user_id", "kind"]
    )

    variances = _compute_median_variances(user_stats)
    scores = {
        name: _deviation_score(name, variance) for name, variance in variances.items()
    }
    # The z-score at which a normal density, relative to its peak, equals the document type's share.
    scores["document_type"] = sqrt(2 * log(col("user_payments") / col("kind_payments")))
    reasons = (
        struct(col(f"{name}_score").alias("score"), lit(name).alias("reason"))
        for name in scores
    )
    highest = greatest(*reasons)
    score_cols = (score.alias(f"{name}_score") for name, score in scores.items())
    return with_stats.select(*deduped.columns, "billed", *score_cols).withColumns(
        {
            "anomaly_score": highest.score,
            "main_reason": when(highest.score > 0, highest.reason),
        }
    )


def _behavior_features() -> dict[str, Column]:
    """Return numeric payment features scaled by asinh, which is log-like but allows values <= 0."""
    period = col("billing_period")
    amount = col("amount").cast("double")
    month_start = make_date(year_of_period(period), period % 100, lit(1))
    days_to_pay = datediff(col("pay_date").cast("date"), month_start)
    return {
        "amount": asinh(amount),
        "share_of_bill": when(col("billed") > 0, asinh(amount / col("billed"))),
        "timing": when(is_year_month(period), asinh(days_to_pay / 30)),
    }


def _compute_median_variances(user_stats: DataFrame) -> dict[str, float]:
    """Return each feature's median variance across subscribers with more than one payment."""
    medians = []
    for name in MIN_SPREADS:
        stats = col(f"usual_{name}")
        medians.append(
            percentile_approx(when(stats.n > 1, stats.variance), 0.5).alias(name)
        )
    return user_stats.agg(*medians).fillna(0.0).first().asDict()


def _moments(column: str) -> Column:
    aggregates = {"n": count(column), "mean": avg(column), "variance": var_pop(column)}
    return struct(*(expr.alias(name) for name, expr in aggregates.items()))


def _deviation_score(feature: str, prior_variance: float) -> Column:
    """Return a feature's absolute leave-one-out (LOO) z-score, or 0 with no payments to compare."""
    stats = col(f"usual_{feature}")
    loo_count = when(stats.n > 1, stats.n - 1)
    residual = col(f"x_{feature}") - stats["mean"]
    loo_residual = residual * stats.n / loo_count
    loo_sum_squares = greatest(
        stats.variance * stats.n - residual * loo_residual, lit(0)
    )
    variance = (loo_sum_squares + prior_variance * PRIOR_PAYMENTS) / (
        loo_count - 1 + PRIOR_PAYMENTS
    )
    stddev = sqrt((variance + MIN_SPREADS[feature] ** 2) * (1 + 1 / loo_count))
    return coalesce(F.abs(loo_residual) / stddev, lit(0.0))
