"""Fit, forecast and evaluate a linear trend of total monthly sales.

``monthly_series`` aggregates the fact table. The other functions take its result, which has
one row per month, so their unpartitioned windows stay small at any data size.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertide.functions.dates import month_number, period_label
from ordertide.functions.numbers import (
    as_double,
    exact_ratio,
    zero_if_null,
    ratio,
    round_half_even,
)
from ordertide.operators.totals import filter_dated, aggregate_totals
from ordertide.policy import DEFAULT_POLICY

HORIZON_MONTHS = DEFAULT_POLICY.horizon_months

# The month of the final year from which forecast periods are counted: the last month with orders,
# or the maximum month in any year, which labels the forecast as starting the next planning year.
ANCHOR_MONTHS = {"last_period": "order_month", "max_month": "max(order_month) OVER ()"}


@dataclass(frozen=True)
class Line:
    """A closed-form least-squares fit over t = 0 .. ``count`` - 1, defined by three column names.

    Evenly spaced points require only two sums: ``total`` = sum(y) and ``moment`` = sum(t * y).
    Points where y is zero contribute to neither, so a sparse series needs no zero-filling.
    """

    count: str = "month_count"
    total: str = "total"
    moment: str = "moment"

    def slope(self) -> Column:
        """Return the change per time step, or zero for a single point."""
        return ratio(F.expr(f"6 * {self._tilt}"), self.denominator())

    def at(self, t: str) -> Column:
        """Evaluate the fitted line at the SQL expression ``t``."""
        return ratio(self.numerator(t), self.denominator())

    def numerator(self, t: str) -> Column:
        """Return the fitted value at ``t`` times ``denominator``; exact if the sums are exact."""
        centered_t = f"(2 * ({t}) - {self.count} + 1)"
        return F.expr(
            f"{self.total} * {self._spread} + {self._tilt} * (3 * {centered_t})"
        )

    def denominator(self) -> Column:
        """Return the integer divisor for ``numerator``."""
        return F.expr(f"{self.count} * {self._spread}")

    @property
    def _tilt(self) -> str:
        return f"(2 * {self.moment} - {self.total} * ({self.count} - 1))"

    @property
    def _spread(self) -> str:
        return f"greatest({self.count} * {self.count} - 1, 1)"


def monthly_series(fact_df: DataFrame) -> DataFrame:
    """Return exact sales per month with orders. ``t`` indexes the months from 0, skipping gaps."""
    t = F.row_number().over(Window.orderBy("order_year", "order_month")) - 1
    return aggregate_totals(filter_dated(fact_df), "order_year", "order_month").select(
        "order_year",
        "order_month",
        zero_if_null("sales").alias("sales"),
        period_label(month_number()).alias("period"),
        t.cast("long").alias("t"),
    )


def fit_trend(series_df: DataFrame) -> DataFrame:
    """Return actual and fitted sales per month, with the trend's slope and intercept."""
    trend = Line()
    return _with_regression_sums(series_df).select(
        "period",
        "t",
        as_double("sales").alias("actual_sales"),
        trend.at("t").alias("fitted_sales"),
        trend.slope().alias("slope"),
        trend.at("0").alias("intercept"),
    )


def forecast(
    series_df: DataFrame, horizon: int = HORIZON_MONTHS, anchor: str = "last_period"
) -> DataFrame:
    """Extrapolate the trend ``horizon`` months ahead. Forecast values can be negative.

    ``anchor`` is a key of ``ANCHOR_MONTHS``. It affects only the period labels, not the values.
    """
    future_df = actual_and_forecast(series_df, horizon, anchor).filter(
        "actual_sales IS NULL"
    )
    return future_df.selectExpr("period", "forecast_sales", "'forecast' AS type")


def actual_and_forecast(
    series_df: DataFrame, horizon: int = HORIZON_MONTHS, anchor: str = "last_period"
) -> DataFrame:
    """Return actuals followed by forecasts. The plotted forecast starts at the last actual month."""
    trend = Line()
    forecast_sales = round_half_even(
        exact_ratio(trend.numerator("t + step"), trend.denominator()), 2
    )
    periods_df = (
        _with_regression_sums(series_df)
        .withColumn("anchor", month_number(month=ANCHOR_MONTHS[anchor]))
        .selectExpr("*", "t = month_count - 1 AS on_forecast_line")
        .selectExpr(
            "*", f"explode(sequence(0, if(on_forecast_line, {horizon}, 0))) AS step"
        )
    )
    month = F.when(F.expr("step = 0"), month_number()).otherwise(
        F.expr("anchor + step")
    )
    return periods_df.orderBy("t", "step").select(
        period_label(month).alias("period"),
        F.expr("if(step = 0, double(sales), NULL) AS actual_sales"),
        F.when(F.expr("step > 0"), forecast_sales).alias("forecast_sales"),
        F.expr("coalesce(actual_sales, forecast_sales) AS value"),
        "on_forecast_line",
    )


def fit_metrics(series_df: DataFrame) -> DataFrame:
    """Compute the trend's in-sample mean absolute error and R-squared."""
    trend = Line()
    residuals_df = _with_regression_sums(series_df).select(
        trend.denominator().alias("scale"),
        (F.col("sales") * trend.denominator() - trend.numerator("t")).alias(
            "scaled_error"
        ),
        ratio(F.expr("sales * month_count - total"), "month_count").alias("deviation"),
    )
    sum_squared_errors = F.sum(ratio("scaled_error", "scale") ** 2)
    unexplained_fraction = zero_if_null(
        ratio(sum_squared_errors, F.sum(F.col("deviation") ** 2))
    )
    return residuals_df.agg(
        round_half_even(
            exact_ratio(F.sum(F.abs("scaled_error")), F.sum("scale")), 2
        ).alias("mae"),
        round_half_even(F.when(F.count("*") > 1, 1 - unexplained_fraction), 3).alias(
            "r2"
        ),
    )


def _with_regression_sums(series_df: DataFrame) -> DataFrame:
    return series_df.selectExpr(
        "*",
        "count(*) OVER () AS month_count",
        "sum(sales) OVER () AS total",
        "sum(sales * t) OVER () AS moment",
    )
