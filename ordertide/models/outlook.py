"""Compare the trend forecast with the plan so planners can act early on a shortfall."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.frames import union_by_name
from ordertide.functions.dates import month_number
from ordertide.functions.numbers import as_double, zero_if_null
from ordertide.models.group_trends import forecast_by, monthly_sales
from ordertide.operators.planning import PLAN_KEYS, latest_targets, quarterly_actuals

_GROUP_KEYS = ["product_type", "market"]


def plan_outlook(lines_df: DataFrame, plan_df: DataFrame) -> DataFrame:
    """Compare actual plus forecast sales with the latest plan, per category and market.

    Covers the two quarters that end within the six months after the last month with orders.
    Actuals, forecasts and targets are unioned and aggregated, which matches null keys and keeps
    groups that have only a plan or only orders.
    """
    monthly_df = monthly_sales(lines_df, _GROUP_KEYS)
    forecasts_df = forecast_by(monthly_df, _GROUP_KEYS, horizon=6).selectExpr(
        "bigint(substring_index(period, '-', 1)) AS year",
        "(order_month + 2) div 3 AS quarter",
        "product_type AS category",
        "market AS region",
        "forecast_sales",
    )
    first_quarter = monthly_df.select(F.floor((F.max(month_number()) + 1) / 3)).scalar()
    quarter_offset = F.expr("year * 4D + quarter - 1") - first_quarter
    combined_df = union_by_name(
        quarterly_actuals(monthly_df), forecasts_df, latest_targets(plan_df)
    )
    actual = as_double(zero_if_null(F.sum("actual")))
    forecast = zero_if_null(F.sum("forecast_sales"))
    planned = as_double(F.sum("planned"))
    return (
        combined_df.filter(F.col("quarter").between(1, 4) & quarter_offset.isin(0, 1))
        .groupBy(*PLAN_KEYS)
        .agg(
            actual.alias("actual_sales"),
            forecast.alias("forecast_sales"),
            (actual + forecast).alias("outlook_sales"),
            planned.alias("planned_sales"),
            (actual + forecast - planned).alias("plan_variance"),
        )
    )
