"""Monthly linear trends per SKU, category or market, fitted using only aggregations.

All groups share one time axis: the months with at least one order. A group's sales are treated
as zero in months where it has none.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordertide.frames import null_safe_join
from ordertide.functions.dates import month_number, period_label
from ordertide.functions.numbers import to_cents, from_cents, zero_if_null
from ordertide.models.student import t_critical_value
from ordertide.models.trend import HORIZON_MONTHS, Line
from ordertide.operators.reports import seasonality_ratios
from ordertide.operators.totals import CALENDAR_KEYS, filter_dated, month_axis, summary


def forecast_by(
    lines_df: DataFrame, keys: Sequence[str], horizon: int = HORIZON_MONTHS
) -> DataFrame:
    """Return ``forecast_sales`` and the calendar ``order_month`` per group and future ``period``.

    Fitting takes a single shuffle of two partial sums per group.
    """
    time_axis = month_axis(lines_df).scalar()
    sales_cents = to_cents(lines_df, "sales")
    trend = Line()
    sums_df = (
        filter_dated(lines_df)
        .withColumn("t", F.array_position(time_axis, month_number()) - 1)
        .groupBy(*keys)
        .agg(
            zero_if_null(F.sum(sales_cents)).alias("total"),
            zero_if_null(F.sum(sales_cents * F.col("t"))).alias("moment"),
        )
        .withColumns(
            {
                "month_count": F.size(time_axis).cast("long"),
                "last_month": F.array_max(time_axis),
            }
        )
    )
    forecast_month = F.expr("last_month + step")
    return sums_df.selectExpr("*", f"explode(sequence(1, {horizon})) AS step").select(
        *keys,
        period_label(forecast_month).alias("period"),
        from_cents(trend.at("month_count - 1 + step")).alias("forecast_sales"),
        (F.pmod(forecast_month, F.lit(12)) + 1).cast("long").alias("order_month"),
    )


def seasonal_forecast(lines_df: DataFrame, horizon: int = HORIZON_MONTHS) -> DataFrame:
    """Return each category's trend forecast, scaled by its seasonal index where available."""
    monthly_df = monthly_sales(lines_df, ["product_type"])
    join_keys = ["product_type", "order_month"]
    seasonality_df = seasonality_ratios(monthly_df, "product_type").select(
        *join_keys, "season_ratio"
    )
    trends_df = forecast_by(monthly_df, ["product_type"], horizon)
    return null_safe_join(trends_df, seasonality_df, join_keys, "left").selectExpr(
        "product_type AS category",
        "period",
        "forecast_sales AS trend_sales",
        "coalesce(season_ratio, 1) AS season_factor",
        "trend_sales * season_factor AS forecast_sales",
    )


def forecast_intervals(
    lines_df: DataFrame, coverage: float = 0.95, horizon: int = HORIZON_MONTHS
) -> DataFrame:
    """Return each category's trend forecast with prediction intervals.

    ``standard_error`` combines the residual variance with the uncertainty of the fitted trend, so
    it grows with the horizon. Intervals assume normal errors and use Student's t because the
    variance is estimated. They are null with fewer than three months of history.
    """
    monthly_df = monthly_sales(lines_df, ["product_type"])
    dof = len(month_axis(monthly_df).first().months) - 2
    category_window = Window.partitionBy("product_type")
    trend = Line()
    sum_exprs = {
        "month_count": "count(*)",
        "total": "sum(cents)",
        "moment": "sum(cents * t)",
    }
    fits_df = (
        _build_dense_series(monthly_df, ["product_type"])
        .withColumns(
            {
                name: F.expr(expr).over(category_window)
                for name, expr in sum_exprs.items()
            }
        )
        .groupBy("product_type", *sum_exprs)
        .agg(
            F.sum((F.col("cents") - trend.at("t")) ** 2).alias("squared_error"),
            F.max("month").alias("last_month"),
        )
    )
    leverage = (
        "(1 + 3 * pow(month_count - 1 + 2 * step, 2) / (pow(month_count, 2) - 1))"
    )
    variance = f"squared_error / (month_count - 2) * (1 + {leverage} / month_count)"
    forecasts_df = fits_df.selectExpr(
        "*", f"explode(sequence(1, {horizon})) AS step"
    ).select(
        F.col("product_type").alias("category"),
        period_label(F.expr("last_month + step")).alias("period"),
        from_cents(trend.at("month_count - 1 + step")).alias("forecast_sales"),
        F.expr(f"if(month_count > 2, sqrt({variance}) / 100, NULL) AS standard_error"),
    )
    point_forecast = F.col("forecast_sales")
    margin = t_critical_value(coverage, max(dof, 1)) * F.col("standard_error")
    return forecasts_df.withColumns(
        {"low_sales": point_forecast - margin, "high_sales": point_forecast + margin}
    )


def backtest(
    lines_df: DataFrame, min_months: int = 12, horizon: int = HORIZON_MONTHS
) -> DataFrame:
    """Run a rolling-origin backtest, returning MAE and RMSE per category, market and horizon.

    Every month with at least ``min_months`` of history is a forecast origin. Cumulative sums give
    the trend fitted up to each origin, so all refits take a single pass over the series.
    """
    keys = ["product_type", "market"]
    time_window = Window.partitionBy(keys).orderBy("t")
    future_actuals = [
        F.lead("cents", step).over(time_window) for step in range(1, horizon + 1)
    ]
    origins_df = _build_dense_series(monthly_sales(lines_df, keys), keys).select(
        *keys,
        F.expr("t + 1L AS month_count"),
        F.sum("cents").over(time_window).alias("total"),
        F.expr("sum(cents * t)").over(time_window).alias("moment"),
        F.array(*future_actuals).alias("ahead"),
    )
    errors_df = (
        origins_df.filter(f"month_count >= {min_months}")
        .selectExpr("*", "posexplode(ahead) AS (skipped, actual)")
        .filter("actual IS NOT NULL")
        .select(
            F.expr("product_type AS category"),
            F.expr("market AS region"),
            F.expr("skipped + 1L AS horizon"),
            from_cents(Line().at("month_count + skipped") - F.col("actual")).alias(
                "miss"
            ),
        )
    )
    return errors_df.groupBy("category", "region", "horizon").agg(
        F.count("*").alias("forecast_count"),
        F.expr("avg(abs(miss)) AS mae"),
        F.expr("sqrt(avg(miss * miss)) AS rmse"),
    )


def monthly_sales(lines_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate sales per group and month into a ``summary`` usable in place of order lines."""
    return summary(filter_dated(lines_df).select(*keys, *CALENDAR_KEYS, "sales"), *keys)


def _build_dense_series(monthly_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return zero-filled ``cents`` per group and ``t``. Each map has at most one entry per month."""
    entries = F.collect_list(F.struct(month_number(), to_cents(monthly_df, "sales")))
    return (
        monthly_df.groupBy(*keys)
        .agg(F.map_from_entries(entries).alias("by_month"))
        .withColumn("months", month_axis(monthly_df).scalar())
        .selectExpr(*keys, "by_month", "posexplode(months) AS (t, month)")
        .selectExpr(
            *keys, "t", "month", "coalesce(try_element_at(by_month, month), 0) AS cents"
        )
    )
