"""Delivery performance by lane and by customer, computed from order lines with features."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertide.functions.numbers import from_cents, percent, sum_cents
from ordertide.operators.ranking import SLICE, with_range_slices, with_lead
from ordertide.operators.totals import filter_shipped
from ordertide.policy import DEFAULT_POLICY

LANE_KEYS = ("market", "country", "ship_mode")


def lane_delay_percentiles(
    lines: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute exact delay percentiles and late revenue per destination and shipping mode.

    Delays are whole days, so a lane of any size aggregates to a small histogram, and the
    percentiles are derived from its cumulative count.
    """
    delay = F.col("delivery_delay_days")
    histogram = (
        filter_shipped(lines)
        .groupBy(*LANE_KEYS, delay)
        .agg(
            F.count("*").alias("line_count"),
            F.sum("is_late_delivery").alias("late_count"),
            sum_cents(lines, "sales", F.col("is_late_delivery") == 1).alias(
                "late_cents"
            ),
        )
    )
    lane_window = Window.partitionBy(*LANE_KEYS)
    cumulative = histogram.withColumns(
        {
            "so_far": F.sum("line_count").over(lane_window.orderBy(delay)),
            "in_lane": F.sum("line_count").over(lane_window),
        }
    )

    def compute_percentile(pct: int) -> Column:
        meets_threshold = F.expr(f"so_far * 100 >= in_lane * {pct}")
        return F.min(F.when(meets_threshold, delay)).alias(f"p{pct}_delay_days")

    return cumulative.groupBy(*LANE_KEYS).agg(
        F.sum("line_count").alias("shipments"),
        *map(compute_percentile, percentiles),
        F.sum("late_count").alias("late_count"),
        from_cents(F.sum("late_cents")).alias("late_revenue"),
    )


def daily_shipments(lines: DataFrame) -> DataFrame:
    """Count shipped and late lines per market and ship date, for batch or streaming input."""
    return (
        lines.filter("ship_date IS NOT NULL")
        .groupBy("market", F.to_date("ship_date").alias("day"))
        .agg(
            F.count("*").alias("shipments"),
            F.sum("is_late_delivery").alias("late_count"),
        )
    )


def late_rate_alerts(
    days: DataFrame,
    window_days: int = 7,
    target_pct: float = DEFAULT_POLICY.late_target_pct,
) -> DataFrame:
    """Return the sliding windows in which a market's late rate is at least ``target_pct``.

    Windows slide by one day. The ``daily_shipments`` aggregates in ``days``, rather than
    individual lines, are exploded into their windows.
    """
    window_starts = F.sequence(F.date_sub("day", window_days - 1), "day")
    window_totals = (
        days.withColumn("window_start", F.explode(window_starts))
        .groupBy("market", "window_start")
        .agg(*[F.sum(name).alias(name) for name in ("shipments", "late_count")])
    )
    breaches = window_totals.filter(f"late_count * 100 >= shipments * {target_pct}")
    return breaches.withColumn("late_rate_pct", percent("late_count", "shipments"))


def customer_timeline(lines: DataFrame) -> DataFrame:
    """Compute each customer's total and late order counts, and longest and current late streaks.

    Orders can be heavily skewed towards one customer, so no window is partitioned by customer
    alone. Orders are range-partitioned into equal slices by customer and time. Each customer's
    orders in a slice are aggregated to five statistics, which are then merged in slice order.
    """
    orders = _customer_orders(lines)
    slice_stats = _streaks_per_slice(
        with_range_slices(orders, ["customer_id", "ordered_at", "order_id"])
    )
    summary = F.struct(SLICE, "orders", "late", "opening", "closing", "longest")
    initial_state = _streak_struct(F.lit(0).cast("long"), F.lit(0).cast("long"))
    customers = slice_stats.groupBy("customer_id").agg(
        F.sum("orders").alias("order_count"),
        F.sum("late").alias("late_orders"),
        F.aggregate(
            F.sort_array(F.collect_list(summary)), initial_state, _merge_streaks
        ).alias("streaks"),
    )
    return customers.select("customer_id", "order_count", "late_orders", "streaks.*")


def repeat_rates(lines: DataFrame, within_days: int = 90) -> DataFrame:
    """Compute yearly repeat purchase rates after late and on-time orders.

    Orders in the last ``within_days`` of the data are excluded, as their outcome is not yet known.
    """
    orders = with_lead(
        _customer_orders(lines), "customer_id", ["ordered_at", "order_id"]
    )
    deadline = F.col("ordered_at") + F.make_dt_interval(F.lit(within_days))
    repeat_count = F.count_if(F.col("next.ordered_at") <= deadline)
    return (
        orders.filter(deadline <= lines.select(F.max("order_date")).scalar())
        .groupBy(
            F.expr("bigint(year(ordered_at)) AS year"),
            F.expr("is_late = 1 AS was_late"),
        )
        .agg(F.count("*").alias("order_count"), repeat_count.alias("repeat_count"))
        .withColumn("repeat_pct", percent("repeat_count", "order_count"))
    )


def _customer_orders(lines: DataFrame) -> DataFrame:
    """Return one row per order of a known customer, with its time and whether any line was late."""
    return (
        lines.filter("customer_id IS NOT NULL AND order_date IS NOT NULL")
        .groupBy("customer_id", "order_id")
        .agg(
            F.min("order_date").alias("ordered_at"),
            F.max("is_late_delivery").alias("is_late"),
        )
    )


def _streaks_per_slice(sliced_orders: DataFrame) -> DataFrame:
    """Compute order counts and leading, trailing and longest late streaks by customer and slice."""
    keys = ["customer_id", SLICE]
    ordered_window = Window.partitionBy(keys).orderBy("ordered_at", "order_id")
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    last_on_time_position = F.expr("max(if(is_late = 0, place, 0))").over(
        running_window
    )
    numbered = sliced_orders.withColumn("place", F.row_number().over(ordered_window))
    streaks = numbered.withColumn("streak", F.col("place") - last_on_time_position)
    return streaks.groupBy(keys).agg(
        F.count("*").alias("orders"),
        F.sum("is_late").alias("late"),
        F.expr("count_if(streak = place) AS opening"),
        F.max_by("streak", "place").alias("closing"),
        F.max("streak").alias("longest"),
    )


def _merge_streaks(so_far: Column, stretch: Column) -> Column:
    """Merge a slice summary into the accumulator; its leading streak extends the current one."""
    extended_streak = so_far["current_late_streak"] + stretch["opening"]
    all_late = stretch["late"] == stretch["orders"]
    return _streak_struct(
        F.greatest(so_far["longest_late_streak"], extended_streak, stretch["longest"]),
        F.when(all_late, extended_streak).otherwise(stretch["closing"]),
    )


def _streak_struct(longest: Column, current: Column) -> Column:
    return F.struct(
        longest.alias("longest_late_streak"), current.alias("current_late_streak")
    )
