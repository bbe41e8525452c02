"""SKU-level demand analysis: stock-out detection, spike detection and demand classification.

Lines are aggregated by day or month before any window function, so partition size is bounded by
the number of periods, even for the best-selling SKU.
"""

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from ordertide.functions.dates import month_number
from ordertide.functions.numbers import (
    from_cents,
    zero_if_null,
    ratio,
    round_float_noise,
    sum_cents,
)
from ordertide.operators.ranking import running_totals
from ordertide.operators.totals import month_axis, filter_sold

# Cumulative revenue percentage thresholds for ABC classes A and B, with SKUs ranked by revenue.
CLASS_A_PCT, CLASS_B_PCT = 80, 95

# The published cut-offs (Syntetos, Boylan and Croston, 2005) for the average demand interval
# (ADI) in months, and for the squared coefficient of variation of demand size.
RARE_INTERVAL, UNEVEN_VARIATION = 1.32, 0.49


def detect_stockouts(lines: DataFrame, min_expected_lines: float = 9) -> DataFrame:
    """Find gaps in each SKU's daily sales that are too long to be explained by chance.

    A gap is measured by the number of lines other SKUs sold during it, so seasonality, growth and
    business-wide closures cause no false positives. ``expected_lines`` is that number times the
    SKU's share of all lines since its first sale. With nine expected lines, the probability of
    seeing none is about 1 in 8,000. ``lost_sales`` prices them at the SKU's mean line value.
    """
    daily_sales = _group_by_day(lines, "sku_id").agg(
        F.count("*").alias("lines"),
        F.count("sales").alias("priced_lines"),
        sum_cents(lines, "sales").alias("cents"),
    )
    ordered_window = Window.partitionBy("sku_id").orderBy("day")
    sku_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    next_sale_day = F.lead("day").over(ordered_window)
    gap_end = F.coalesce(F.lead("lines_before").over(ordered_window), "lines_in_all")
    lifetime_lines = F.col("lines_in_all") - F.min("lines_before").over(sku_window)
    sku_lines = F.sum("lines").over(sku_window).cast("double")
    line_value = (
        ratio(F.sum("cents").over(sku_window), F.sum("priced_lines").over(sku_window))
        / 100
    )
    sales_gaps = daily_sales.join(
        F.broadcast(_cumulative_line_counts(lines)), "day"
    ).select(
        "sku_id",
        F.date_add("day", 1).alias("first_day"),
        F.coalesce(F.date_sub(next_sale_day, 1), "last_day").alias("last_day"),
        next_sale_day.isNull().alias("is_ongoing"),
        (sku_lines * (gap_end - F.col("lines_so_far")) / lifetime_lines).alias(
            "expected_lines"
        ),
        line_value.alias("line_value"),
    )
    stockouts = sales_gaps.filter(F.col("expected_lines") >= min_expected_lines)
    lost_sales = F.col("expected_lines") * F.col("line_value")
    return stockouts.withColumn("lost_sales", lost_sales).drop("line_value")


def detect_demand_spikes(
    lines: DataFrame, baseline_days: int = 28, min_sigmas: float = 4
) -> DataFrame:
    """Find days when a SKU's units far exceed its mean over the prior ``baseline_days`` sale days.

    ``excess_sigmas`` is the z-score against that rolling baseline. The standard deviation is
    floored at one unit, so a SKU with constant demand is not flagged for selling one extra unit.
    """
    ordered_window = Window.partitionBy("sku_id").orderBy("day")

    def sum_over_baseline(value: Column) -> Column:
        preceding_sum, expired_sum = (
            F.sum(value).over(
                ordered_window.rowsBetween(Window.unboundedPreceding, -offset)
            )
            for offset in (1, baseline_days + 1)
        )
        return preceding_sum - zero_if_null(expired_sum)

    units = F.col("units").cast("double")
    baseline = {
        "earlier_days": F.row_number().over(ordered_window) - 1,
        "total": sum_over_baseline(units),
        "squares": sum_over_baseline(units * units),
    }
    daily_units = (
        _group_by_day(lines, "sku_id")
        .agg(F.sum("quantity").alias("units"))
        .withColumns(baseline)
    )
    mean = F.col("total") / baseline_days
    variance = (F.col("squares") - mean * F.col("total")) / (baseline_days - 1)
    scored = daily_units.filter(F.col("earlier_days") >= baseline_days).select(
        "sku_id",
        F.col("day").alias("order_day"),
        "units",
        mean.alias("usual_units"),
        ((units - mean) / F.sqrt(F.greatest(variance, F.lit(1)))).alias(
            "excess_sigmas"
        ),
    )
    return scored.filter(F.col("excess_sigmas") > min_sigmas)


def demand_classes(lines: DataFrame) -> DataFrame:
    """Assign each SKU an ABC revenue class and a monthly demand pattern.

    Together they guide inventory planning. Demand in nearly every month is ``smooth`` (stable
    size) or ``erratic`` (variable size); less frequent demand is ``intermittent`` or ``lumpy``.
    """
    sku_stats = (
        monthly_demand(lines)
        .groupBy("sku_id")
        .agg(
            zero_if_null(F.sum("cents")).alias("cents"),
            F.expr("(max(age) + 1) / count(*) AS demand_interval"),
            F.expr(
                "count(*) * sum(units * units) / pow(sum(units), 2) - 1 AS size_variation"
            ),
        )
    )
    ranked = running_totals(
        sku_stats, [F.desc("cents"), "sku_id"], {"revenue": F.col("cents")}
    )

    def is_in_top_share(share_pct: int) -> Column:
        return F.expr(
            f"cents > 0 AND (revenue - cents) * 100 < all_revenue * {share_pct}"
        )

    abc_class = F.when(is_in_top_share(CLASS_A_PCT), "A").when(
        is_in_top_share(CLASS_B_PCT), "B"
    )
    is_infrequent = F.col("demand_interval") > RARE_INTERVAL
    is_variable = round_float_noise(F.col("size_variation")) > UNEVEN_VARIATION
    pattern = (
        F.when(is_infrequent & is_variable, "lumpy")
        .when(is_infrequent, "intermittent")
        .when(is_variable, "erratic")
        .otherwise("smooth")
    )
    return ranked.select(
        "sku_id",
        from_cents("cents").alias("total_revenue"),
        abc_class.otherwise("C").alias("abc_class"),
        "demand_interval",
        "size_variation",
        pattern.alias("pattern"),
    )


def monthly_demand(lines: DataFrame) -> DataFrame:
    """Aggregate ``units`` and ``cents`` per SKU for each month in which it sold.

    A month's ``age`` is the number of later months with at least one order.
    """
    active_months = month_axis(lines).scalar()
    return (
        filter_sold(lines)
        .groupBy("sku_id", month_number().alias("month"))
        .agg(
            F.expr("double(sum(quantity)) AS units"),
            sum_cents(lines, "sales").alias("cents"),
        )
        .withColumn(
            "age",
            F.size(active_months) - F.array_position(active_months, F.col("month")),
        )
    )


def _group_by_day(lines: DataFrame, *keys: str) -> GroupedData:
    return filter_sold(lines).groupBy(*keys, F.to_date("order_date").alias("day"))


def _cumulative_line_counts(lines: DataFrame) -> DataFrame:
    """Return one row per day with sales, with cumulative line counts across all SKUs."""
    daily_counts = _group_by_day(lines).count()
    return daily_counts.selectExpr(
        "day",
        "sum(count) OVER (ORDER BY day) - count AS lines_before",
        "sum(count) OVER (ORDER BY day) AS lines_so_far",
        "sum(count) OVER () AS lines_in_all",
        "max(day) OVER () AS last_day",
    )
