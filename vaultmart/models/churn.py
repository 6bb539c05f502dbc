"""Predict which subscribers will churn within a year."""

from collections.abc import Callable

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    dayofmonth,
    greatest,
    least,
    lit,
    log,
    log1p,
    when,
)

from vaultmart.functions.periods import (
    is_year_month,
    months_between,
    year_month,
    year_of_period,
)
from vaultmart.functions.totals import total
from vaultmart.operators.joins import union_all
from vaultmart.session import checkpointed
from vaultmart.sources.tables import YEAR

SUM_COLUMNS = ("charges", "billed", "payments", "paid", "months_late", "issues")
# Bitmasks with one bit per calendar month.
MONTH_SET_COLUMNS = ("billed_months", "paid_months")


def build_churn_examples(
    charges: DataFrame, payments: DataFrame, issues: DataFrame
) -> DataFrame:
    """Return one example for each subscriber and year in which they are billed for December.

    An example is labeled `churned` if the subscriber is not billed for the next December. Its
    `features` use only rows dated in or before the example's year.
    """
    period = col("billing_period")
    month_bit = when(
        is_year_month(period), call_function("shiftleft", lit(1), period % 100)
    )
    months_late = (
        months_between(period, year_month(col("pay_date")))
        + dayofmonth("pay_date") / 31
    )
    one = lit(1)
    amount = col("amount").cast("double")
    facts = [
        (charges, {"charges": one, "billed": amount, "billed_months": month_bit}),
        (
            payments,
            {
                "payments": one,
                "paid": amount,
                "paid_months": month_bit,
                "months_late": when(is_year_month(period), _clamp(months_late, 0, 6)),
            },
        ),
        (issues, {"issues": one}),
        (
            charges.filter(period % 100 == 12),
            {YEAR: year_of_period(period), "decembers": one},
        ),
    ]
    yearly_totals = (
        union_all(df.withColumns(exprs) for df, exprs in facts)
        .filter(col("user_id").isNotNull())
        .groupBy("user_id", YEAR)
        .agg(
            *(total(name).alias(name) for name in (*SUM_COLUMNS, "decembers")),
            *(
                bit_count(bit_or(coalesce(name, lit(0)))).alias(name)
                for name in MONTH_SET_COLUMNS
            ),
        )
    )
    user_window = Window.partitionBy("user_id").orderBy(YEAR)
    is_retained = F.sum("decembers").over(user_window.rangeBetween(1, 1)) > 0
    features = [
        *_build_features(col),
        *_build_features(lambda name: F.sum(name).over(user_window)),
    ]
    examples = yearly_totals.select(
        "user_id",
        YEAR,
        "decembers",
        (~is_retained.eqNullSafe(True)).alias("churned"),
        array(*features).alias("features"),
    )
    return examples.filter(col("decembers") > 0).drop("decembers")


def score_churn(examples: DataFrame, first_year: int, year: int) -> DataFrame:
    """Score the examples of `year` with a logistic regression trained on `[first_year, year)`.

    Unless the training set contains both classes, no model is fitted and every score is 0.5.
    """
    examples = checkpointed(
        examples.filter(col(YEAR).between(first_year, year))
    ).withColumns(
        {
            "features": array_to_vector(col("features")),
            "label": col("churned").cast("double"),
        }
    )
    train_df = examples.filter(col(YEAR) < year)
    scoring_df = examples.filter(col(YEAR) == year)
    score = lit(0.5)
    if train_df.select("label").distinct().count() == 2:
        model = LogisticRegression(regParam=0.01, maxIter=30, tol=1e-4).fit(train_df)
        scoring_df = model.transform(scoring_df)
        score = vector_to_array(col("probability"))[1]
    return scoring_df.select("user_id", "churned", score.alias("churn_score"))


def _build_features(get_metric: Callable[[str], Column]) -> list[Column]:
    """Build features for tenure, purchase volume, payment behavior and support issue frequency."""
    months = get_metric("billed_months") + 1
    return [
        log(months),
        log1p(get_metric("charges") / months),
        log1p(get_metric("issues")),
        log1p(get_metric("issues") * 12 / months),
        _clamp(get_metric("paid_months") / months, 0, 1),
        _clamp(get_metric("paid") / greatest(get_metric("billed"), lit(1)), 0, 1.5),
        get_metric("months_late") / greatest(get_metric("payments"), lit(1)),
    ]


def _clamp(value: Column, lower: float, upper: float) -> Column:
    return least(greatest(value, lit(lower)), lit(upper))
