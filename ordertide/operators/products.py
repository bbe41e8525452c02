"""Product analytics for a catalogue that grows with the data and is skewed by a few best sellers.

Each analysis takes order lines with the feature columns it requires.
"""

from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertide.frames import null_safe_join, latest_per_key
from ordertide.functions.numbers import (
    as_double,
    from_cents,
    zero_if_null,
    percent,
    ratio,
    sum_cents,
)
from ordertide.functions.text import strip_whitespace
from ordertide.operators import cleaning
from ordertide.operators.features import HIGH, LOW, MEDIUM
from ordertide.operators.medians import group_medians
from ordertide.operators.ranking import running_totals
from ordertide.operators.skew import HOT_KEY_ROWS, HotKeys
from ordertide.operators.totals import filter_dated
from ordertide.sources.scratch import Scratch, checkpoint_frame


def product_pareto(lines: DataFrame) -> DataFrame:
    """Rank all products by revenue, with their individual and cumulative revenue shares."""
    measures = {"revenue_rank": F.lit(1), "revenue": F.col("cents")}
    return running_totals(
        _product_revenue(lines), _revenue_sort_order(), measures
    ).select(
        "product",
        "category",
        "revenue_rank",
        from_cents("cents").alias("total_revenue"),
        percent("cents", "all_revenue").alias("revenue_share_pct"),
        percent("revenue", "all_revenue").alias("cumulative_share_pct"),
    )


def top_products_per_market(lines: DataFrame, count: int = 10) -> DataFrame:
    """Return the top products by revenue per market and quarter, with their share of its sales.

    Spark also applies the rank limit map-side, so no task receives a market's entire catalogue.
    """
    lines = filter_dated(lines).withColumn(
        "quarter_no", F.expr("order_year * 4 + order_quarter - 1")
    )
    keys = ["quarter_no", "market"]
    rank = F.row_number().over(Window.partitionBy(keys).orderBy(_revenue_sort_order()))
    ranked = _product_revenue(lines, *keys).withColumn("revenue_rank", rank)
    market_totals = lines.groupBy(keys).agg(
        sum_cents(lines, "sales").alias("market_cents")
    )
    top_products = null_safe_join(
        ranked.filter(F.col("revenue_rank") <= count), market_totals, keys
    )
    return top_products.select(
        "market",
        F.expr("quarter_no div 4 AS year"),
        F.expr("quarter_no % 4 + 1 AS quarter"),
        F.col("revenue_rank").cast("long"),
        "product",
        "category",
        from_cents("cents").alias("total_revenue"),
        percent("cents", "market_cents").alias("revenue_share_pct"),
    )


def sku_risk_distribution(lines: DataFrame) -> DataFrame:
    """Return each SKU's line counts by risk tier, maximum risk score and high-risk revenue."""
    tier = F.col("stockout_risk_tier")
    is_high = tier == HIGH
    return lines.groupBy("sku_id").agg(
        F.count("*").alias("line_count"),
        F.count_if(tier == LOW).alias("low_lines"),
        F.count_if(tier == MEDIUM).alias("medium_lines"),
        F.count_if(is_high).alias("high_lines"),
        percent(F.count_if(is_high), F.count("*")).alias("high_risk_pct"),
        F.max("stockout_risk_score").alias("max_score"),
        from_cents(sum_cents(lines, "sales", is_high)).alias("high_risk_revenue"),
    )


def loss_making_lines(lines: DataFrame, hot_above: int = HOT_KEY_ROWS) -> DataFrame:
    """Return lines sold at a loss whose SKU has a positive median margin.

    ``lost_profit`` is the expected profit at that margin minus the actual profit. SKUs with more
    than ``hot_above`` lines are treated as hot keys to avoid skew in both the median and the join.
    """
    priced_lines = lines.filter(
        "sku_id IS NOT NULL AND profit IS NOT NULL AND sales != 0"
    )
    hot_keys = HotKeys.find(lines.filter("sku_id IS NOT NULL"), ["sku_id"], hot_above)
    median_margins = group_medians(priced_lines, "profit_margin_pct", hot_keys).filter(
        "median > 0"
    )
    loss_lines = priced_lines.filter("sales > 0 AND profit < 0")
    return hot_keys.join(loss_lines, median_margins, spread_by=["line_id"]).selectExpr(
        "line_id",
        "sku_id",
        "profit_margin_pct",
        "median AS sku_median_margin_pct",
        "double(sales) * median / 100 - double(profit) AS lost_profit",
    )


def rolling_demand(lines: DataFrame, days: int = 30) -> DataFrame:
    """Return each SKU's sales and units over the trailing ``days``, for every day it has orders.

    Lines are aggregated daily first, so a SKU's window partition has at most one row per day. Each
    trailing sum is the difference of two running totals, which Spark updates in constant time per
    row; a sliding window frame would be recomputed for every row.
    """
    daily_totals = (
        lines.filter("sku_id IS NOT NULL AND order_date IS NOT NULL")
        .groupBy("sku_id", F.expr("unix_date(date(order_date)) AS day_no"))
        .agg(sum_cents(lines, "sales").alias("cents"), F.sum("quantity").alias("units"))
    )
    sku_window = Window.partitionBy("sku_id").orderBy("day_no")

    def sum_trailing_days(name: str) -> Column:
        total_before_window = F.sum(name).over(
            sku_window.rangeBetween(Window.unboundedPreceding, -days)
        )
        return zero_if_null(F.sum(name).over(sku_window)) - zero_if_null(
            total_before_window
        )

    return daily_totals.select(
        "sku_id",
        F.date_from_unix_date("day_no").alias("order_day"),
        from_cents("cents").alias("day_sales"),
        from_cents(sum_trailing_days("cents")).alias(f"sales_{days}d"),
        sum_trailing_days("units").alias(f"units_{days}d"),
    ).withColumn("avg_daily_units", as_double(f"units_{days}d") / days)


def reorder_points(raw: DataFrame, service_level: float = 0.95) -> DataFrame:
    """Compute the reorder point for each named product in the raw export.

    The reorder point is the expected demand over the supplier's mean lead time, plus the safety
    stock needed to meet ``service_level``. A product's daily demand is measured from its first
    order to the last order of any product, and days without orders count as zero. Returns and
    negative lead times are excluded, and missing lead times are imputed with the median.

    Lines are deduplicated by ``line_id``, ignoring whitespace and price differences. Other conflicts
    are resolved by keeping the greatest version, ordered by name, date, quantity and lead time.
    """
    versions = cleaning.parse_dates(raw).withColumn(
        "product_name", strip_whitespace(F.col("product_name"))
    )
    required_columns = ["product_name", "order_date", "quantity", "lead_time"]
    with Scratch(raw.sparkSession) as scratch:
        deduplicated = latest_per_key(
            versions.select("line_id", *required_columns),
            ["line_id"],
            *required_columns,
        )
        lines = scratch.stage(deduplicated)
        return checkpoint_frame(
            _reorder_points(cleaning.impute_medians(lines), service_level)
        )


def _reorder_points(orders: DataFrame, service_level: float) -> DataFrame:
    sales_lines = orders.filter("order_date IS NOT NULL AND quantity > 0")
    named_product_lines = sales_lines.filter("product_name != ''")
    daily_totals = named_product_lines.groupBy(
        "product_name", F.to_date("order_date").alias("day")
    ).agg(
        F.sum("quantity").alias("units"),
        F.expr("sum(greatest(lead_time, 0)) AS lead_total"),
        F.expr("count_if(lead_time >= 0) AS lead_count"),
    )
    product_stats = daily_totals.groupBy("product_name").agg(
        F.min("day").alias("first_day"),
        F.sum("units").alias("total"),
        F.expr("sum(units * units) AS squares"),
        ratio(F.sum("lead_total"), F.sum("lead_count")).alias("lead_days"),
    )
    last_day = sales_lines.select(F.to_date(F.max("order_date"))).scalar()
    variance = (
        "greatest(squares * day_count - total * total, 0) / day_count / day_count"
    )
    safety_factor = NormalDist().inv_cdf(service_level)
    return product_stats.withColumn(
        "day_count", F.datediff(last_day, "first_day") + 1
    ).selectExpr(
        "product_name AS product",
        "total / day_count AS avg_daily_units",
        "lead_days",
        f"{safety_factor}D * sqrt({variance} * lead_days) AS safety_stock",
        "avg_daily_units * lead_days + safety_stock AS reorder_point",
    )


def _product_revenue(lines: DataFrame, *keys: str) -> DataFrame:
    product_keys = [
        F.expr("product_name AS product"),
        F.expr("product_type AS category"),
    ]
    return lines.groupBy(*keys, *product_keys).agg(
        zero_if_null(sum_cents(lines, "sales")).alias("cents")
    )


def _revenue_sort_order() -> list[Column]:
    return [F.desc("cents"), F.asc("product"), F.asc("category")]
