"""Service-level metrics that account for unshipped lines.

The standard late rate treats a line without a ship date as on time, so it improves when shipping
stalls. These metrics get worse instead.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordertide.functions.dates import elapsed_days, month_number_of, period_label
from ordertide.functions.numbers import from_cents, percent, sum_cents
from ordertide.operators.totals import filter_dated


def order_fulfilment(lines: DataFrame) -> DataFrame:
    """Compute on-time, in-full (OTIF) order metrics per month and market.

    An order is keyed by ``order_id`` and market. It is complete if all its lines have shipped,
    split if they shipped on different days, and perfect if it is complete with no late lines.
    """
    orders = (
        filter_dated(lines)
        .groupBy("order_id", "market")
        .agg(
            month_number_of("min(order_date)").alias("month"),
            F.expr("every(ship_date IS NOT NULL) AS is_complete"),
            F.expr("date(min(ship_date)) < date(max(ship_date)) AS is_split"),
            F.expr("max(is_late_delivery) = 1 AS is_late"),
        )
    )
    monthly = orders.groupBy(F.col("month").alias("period"), "market").agg(
        F.count("*").alias("order_count"),
        F.count_if("is_complete").alias("complete_orders"),
        F.count_if("is_split").alias("split_orders"),
        F.expr("count_if(is_complete AND NOT is_late) AS perfect_orders"),
    )
    perfect_pct = percent("perfect_orders", "order_count")
    return monthly.withColumns(
        {"period": period_label(F.col("period")), "perfect_pct": perfect_pct}
    )


def time_to_ship(
    lines: DataFrame, keys: Sequence[str] = ("market", "ship_mode")
) -> DataFrame:
    """Estimate, per group, the probability that a line ships within each number of whole ``days``.

    Uses the Kaplan-Meier estimator: unshipped lines are right-censored and stay in the risk set
    for as long as they were observed. Lines shipped before their order date are excluded.
    """
    observation_end = lines.selectExpr(
        "greatest(max(order_date), max(ship_date))"
    ).scalar()
    histogram = (
        filter_dated(lines)
        .filter("ship_date IS NULL OR ship_date >= order_date")
        .withColumn("seen_until", F.coalesce("ship_date", observation_end))
        .groupBy(*keys, elapsed_days("order_date", "seen_until").alias("days"))
        .agg(F.count("*").alias("lines"), F.count("ship_date").alias("shipped_lines"))
    )
    days_window = Window.partitionBy(*keys).orderBy("days")
    at_risk_count = F.sum("lines").over(
        Window.partitionBy(*keys).orderBy(F.desc("days"))
    )
    survival_prob = F.product(1 - F.col("shipped_lines") / F.col("waiting_lines")).over(
        days_window
    )
    event_table = histogram.withColumn("waiting_lines", at_risk_count).filter(
        "shipped_lines > 0"
    )
    shipped_pct = (100 * (1 - survival_prob)).alias("shipped_pct")
    return event_table.select(
        *keys, "days", "waiting_lines", "shipped_lines", shipped_pct
    )


def backlog_aging(lines: DataFrame, ages: Sequence[int] = (7, 30, 90)) -> DataFrame:
    """Summarise the size and age of each market's backlog of unshipped lines at each month end.

    To avoid a range join, lines are aggregated by order day and shipping month, then exploded to
    the month ends that they span. Ages are in calendar days.
    """
    last_month = lines.select(month_number_of("max(order_date)")).scalar()
    cohorts = (
        filter_dated(lines)
        .filter("ship_date IS NULL OR date(ship_date) > last_day(order_date)")
        .groupBy(
            "market",
            F.to_date("order_date").alias("day"),
            month_number_of("ship_date").alias("shipped_in"),
        )
        .agg(F.count("*").alias("lines"), sum_cents(lines, "sales").alias("cents"))
    )
    order_month = month_number_of("day")
    month_ends = F.sequence(order_month, F.least(F.col("shipped_in") - 1, last_month))
    age = F.datediff(
        F.last_day(F.add_months("day", F.col("period") - order_month)), "day"
    )
    aged_counts = [
        F.expr(f"sum(if(age > {days}, lines, 0)) AS lines_over_{days}_days")
        for days in ages
    ]
    return (
        cohorts.withColumn("period", F.explode(month_ends))
        .withColumn("age", age.cast("long"))
        .groupBy("period", "market")
        .agg(
            F.sum("lines").alias("open_lines"),
            from_cents(F.sum("cents")).alias("open_sales"),
            *aged_counts,
            F.max("age").alias("oldest_days"),
        )
        .withColumn("period", period_label(F.col("period")))
    )
