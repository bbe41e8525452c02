"""Select each SKU's forecasting method by backtesting on recent months.

Every method needs only a SKU's latest months and two sums over the rest of its history. A single
aggregation computes these, and all backtests are derived from them without another shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.functions.dates import month_number_of
from ordertide.models.trend import Line
from ordertide.operators.totals import filter_sold

RECENT_MONTHS = 6

# Errors are compared at this many decimal places, and ties go to the simpler method.
TIE_DECIMALS = 6


def best_fit_forecast(lines: DataFrame, backtest_months: int = 6) -> DataFrame:
    """Forecast next month's units per SKU using the ``method`` with the lowest backtest ``rmse``.

    A SKU's series covers every calendar month since its first sale. Each of its last
    ``backtest_months`` is forecast from earlier months only. A SKU in its first month has a null
    ``rmse``.
    """
    candidates = []
    for rank, (method, forecast) in enumerate(_candidate_forecasts().items()):
        rmse = F.sqrt(F.avg((forecast - F.col("actual")) ** 2))
        outcome = F.struct(
            F.lit(method).alias("method"),
            rmse.alias("rmse"),
            F.max(F.when(F.col("hidden") == 0, forecast)).alias("forecast_units"),
        )
        sort_keys = [
            F.round(rmse, TIE_DECIMALS).alias("error"),
            F.lit(rank).alias("rank"),
        ]
        candidates.append(F.struct(*sort_keys, outcome.alias("outcome")))
    best_by_sku = (
        _build_backtest_inputs(lines, backtest_months)
        .groupBy("sku_id")
        .agg(F.least(*candidates).alias("best"))
    )
    return best_by_sku.select("sku_id", "best.outcome.*")


def _candidate_forecasts() -> dict[str, Column]:
    """Return each method's forecast expression over ``_build_backtest_inputs``, simplest first."""
    overall_mean = F.col("total") / F.col("month_count")
    recent_total = _array_sum(F.slice("past", 1, RECENT_MONTHS))
    return {
        "overall_mean": overall_mean,
        "recent_mean": recent_total / F.least("month_count", F.lit(RECENT_MONTHS)),
        "last_month": F.col("past")[0],
        "year_ago": F.when(F.col("month_count") >= 12, F.col("past")[11]).otherwise(
            overall_mean
        ),
        "trend": F.greatest(Line().at("month_count"), F.lit(0)),
    }


def _build_backtest_inputs(lines: DataFrame, backtest_months: int) -> DataFrame:
    """Build one row per SKU and holdout size, with the last ``hidden`` months (0, 1, ...) held out.

    Each row has the twelve ``past`` months, latest first, and the sums needed to fit a ``Line``.
    ``actual`` is the units sold in the first holdout month.
    """
    last_month = filter_sold(lines).select(month_number_of("max(order_date)")).scalar()
    sales_with_age = filter_sold(lines).withColumns(
        {
            "age": last_month - month_number_of("order_date"),
            "units": F.expr("double(quantity)"),
        }
    )
    monthly_units = [
        F.expr(f"sum(if(age = {age}, units, 0))") for age in range(backtest_months + 12)
    ]
    sku_totals = sales_with_age.groupBy("sku_id").agg(
        F.max("age").alias("first_age"),
        F.sum("units").alias("all_units"),
        F.expr("sum(units * age) AS all_unit_ages"),
        F.array(*monthly_units).alias("latest"),
    )
    holdout_units = F.slice("latest", 1, F.col("hidden"))
    train_total = F.col("all_units") - _array_sum(holdout_units)
    holdout_unit_ages = _array_sum(
        F.transform(holdout_units, lambda units, age: units * age)
    )
    holdout_months = F.expr(
        f"explode(sequence(0, least(first_age, {backtest_months})))"
    )
    return sku_totals.withColumn("hidden", holdout_months).select(
        "sku_id",
        "hidden",
        F.expr("get(latest, hidden - 1) AS actual"),
        F.expr("slice(latest, hidden + 1, 12) AS past"),
        F.expr("first_age + 1L - hidden AS month_count"),
        train_total.alias("total"),
        (
            F.col("first_age") * train_total
            - F.col("all_unit_ages")
            + holdout_unit_ages
        ).alias("moment"),
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
