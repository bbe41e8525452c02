"""Data quality checks for raw exports and stored order lines."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.functions.dates import month_number_of, period_label
from ordertide.functions.numbers import as_double, zero_if_null, percent, sum_cents
from ordertide.functions.text import strip_whitespace
from ordertide.operators import cleaning
from ordertide.operators.cleaning import COPIES, UNPARSED, CleaningResult
from ordertide.operators.features import add_delivery
from ordertide.operators.roles import Roles
from ordertide.operators.totals import filter_dated
from ordertide.policy import DEFAULT_POLICY, Policy

# Conditions that make a line's delay, margin, unit revenue or risk missing or misleading.
LINE_RULES = {
    "no_order_date": "order_date IS NULL",
    "no_ship_date": "ship_date IS NULL",
    "ships_before_order": "ship_date < order_date",
    "missing_measure": "sales IS NULL OR quantity IS NULL OR profit IS NULL",
    "zero_quantity": "quantity = 0",
    "zero_sales": "sales = 0",
}

_STATISTICS = ("min", "max", "mean", "stddev")


def build_load_audit(
    cleaned: CleaningResult,
    roles: Roles | None = None,
    rejected_df: DataFrame | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return audit metrics for the cleaning step as ``metric, subject, value`` rows.

    Lines in ``rejected_df``, which were rejected before cleaning, are counted by reason.
    """
    roles = roles or Roles.detect(cleaned.rows.schema)
    df = cleaned.tracked
    input_count = zero_if_null(F.sum(COPIES))
    clean_count = F.count("*")
    metrics = [
        _metric_struct("input_rows", "all", input_count),
        _metric_struct("input_columns", "all", F.lit(len(cleaned.rows.columns))),
        _metric_struct("duplicates_removed", "all", input_count - clean_count),
        _metric_struct("clean_rows", "all", clean_count),
    ]
    if roles.order_date and roles.ship_date:
        df = add_delivery(df, roles, policy)
        late_rate = percent(F.sum("is_late_delivery"), clean_count)
        metrics.append(_metric_struct("late_delivery_rate_pct", "all", late_rate))
    for name, stats in cleaned.gaps.items():
        metrics.append(_metric_struct("nulls_filled", name, F.lit(stats.missing)))
        metrics.append(_metric_struct("median", name, F.lit(stats.median)))
    for name in df.schema[UNPARSED].dataType.names if UNPARSED in df.columns else ():
        metrics.append(
            _metric_struct("dates_unparsed", name, F.count(F.col(UNPARSED)[name]))
        )
    metrics.append(_metric_struct("table_rows", "fact_orders", clean_count))
    audit = df.agg(F.array(*metrics).alias("figures")).select(F.inline("figures"))
    if rejected_df is None:
        return audit
    by_reason = rejected_df.groupBy("reason").count()
    return audit.union(
        by_reason.selectExpr("'lines_rejected'", "reason", "double(count)")
    )


def with_table_row_counts(
    audit: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Append each table's row count to the output of ``build_load_audit``."""
    for name, table in tables.items():
        audit = audit.union(table.agg(F.lit("table_rows"), F.lit(name), F.count("*")))
    return audit


def validate_lines(lines: DataFrame) -> DataFrame:
    """Return one row per order line and violated rule in ``LINE_RULES``."""
    checks = [F.when(F.expr(condition), rule) for rule, condition in LINE_RULES.items()]
    invalid_df = lines.filter(" OR ".join(LINE_RULES.values()))
    violations = invalid_df.select(
        "line_id", F.explode(F.array(*checks)).alias("rule"), "order_id"
    )
    return violations.filter(F.col("rule").isNotNull())


def find_conflicting_lines(raw: DataFrame) -> DataFrame:
    """Find lines with multiple versions after deduplication, which would be double-counted.

    ``conflict`` is ``padding`` if stripping whitespace makes the versions equal, and ``content``
    otherwise. Equality is checked by comparing the minimum and maximum hash, which avoids a
    self-join or collecting the versions.
    """
    version_hash = _row_hash(raw.columns).alias("version")
    content_hash = _row_hash(raw.columns, cleaning.text_columns(raw)).alias("content")
    versions = (
        cleaning.null_non_finite(raw)
        .groupBy("line_id", "sales", version_hash, content_hash)
        .count()
    )
    per_line = versions.groupBy("line_id").agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("version_count"),
        F.expr("if(min(content) = max(content), 'padding', 'content') AS conflict"),
        F.min("sales").alias("min_sales"),
        F.max("sales").alias("max_sales"),
    )
    return per_line.filter("version_count > 1")


def find_duplicate_bookings(lines: DataFrame) -> DataFrame:
    """Return one row per group of stored lines that differ only in line id and load time.

    Dropping exact duplicates does not catch these. ``overstated_sales`` is the amount by which
    the extra bookings inflate revenue.
    """
    content_cols = [
        name for name in lines.columns if name not in ("line_id", "loaded_at")
    ]
    bookings = lines.groupBy("order_id", "sales", _row_hash(content_cols)).agg(
        F.min("line_id").alias("first_line_id"),
        F.max("line_id").alias("last_line_id"),
        F.count("*").alias("booking_count"),
    )
    return bookings.filter("booking_count > 1").selectExpr(
        "order_id",
        "first_line_id",
        "last_line_id",
        "booking_count",
        "double(sales * (booking_count - 1)) AS overstated_sales",
    )


def close_completeness(
    lines: DataFrame, days_after: Sequence[int] = (0, 3, 7, 30, 90)
) -> DataFrame:
    """Return the percentage of monthly lines and sales loaded by each cutoff after month end.

    Late-arriving data understates recent months and biases the trend downward. This shows how
    long to wait before a month's totals are reliable.
    """
    load_lag_days = F.datediff(F.to_date("loaded_at"), F.last_day("order_date"))
    arrivals = (
        filter_dated(lines)
        .groupBy(
            month_number_of("order_date").alias("month"), load_lag_days.alias("wait")
        )
        .agg(F.count("*").alias("lines"), sum_cents(lines, "sales").alias("sales"))
    )

    def percent_loaded(name: str) -> Column:
        loaded = F.sum(F.when(F.col("wait") <= F.col("days_after"), F.col(name)))
        return percent(zero_if_null(loaded), F.sum(name)).alias(f"{name}_pct")

    return (
        arrivals.withColumn(
            "days_after", F.explode(F.lit(list(days_after)).cast("array<bigint>"))
        )
        .groupBy(period_label(F.col("month")).alias("period"), "days_after")
        .agg(percent_loaded("lines"), percent_loaded("sales"))
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute null and exact distinct counts per column, and min/max/mean/stddev per measure."""
    df = cleaning.null_non_finite(df)
    measures = cleaning.measure_columns(df)

    def build_profile(name: str) -> Column:
        value = f"double(`{name}`)" if name in measures else "double(NULL)"
        metrics = [f"count(*) - count(`{name}`) AS null_count"]
        metrics += [
            f"{statistic}({value}) AS {statistic}_value" for statistic in _STATISTICS
        ]
        return F.struct(F.lit(name).alias("column_name"), *map(F.expr, metrics))

    profiles = df.agg(
        F.array(*map(build_profile, df.columns)).alias("profiles")
    ).select(F.posexplode("profiles").alias("position", "profile"))
    return profiles.join(_distinct_counts(df), "position", "left").select(
        "profile.column_name",
        "profile.null_count",
        zero_if_null("distinct_count").alias("distinct_count"),
        *[f"profile.{statistic}_value" for statistic in _STATISTICS],
    )


def _distinct_counts(df: DataFrame) -> DataFrame:
    """Count distinct non-null values by column position.

    Columns are unpivoted into one slot per data type to keep shuffled rows narrow. Multiple
    ``count_distinct`` calls in one aggregation would make them as wide as the table.
    """
    dtypes = dict.fromkeys(dtype for _, dtype in df.dtypes)
    slots = {f"slot_{i}": dtype for i, dtype in enumerate(dtypes)}

    def build_struct(position: int, name: str, column_dtype: str) -> str:
        fields = [
            f"CAST({f'`{name}`' if dtype == column_dtype else 'NULL'} AS {dtype}) AS {slot}"
            for slot, dtype in slots.items()
        ]
        return f"struct({position} AS position, {', '.join(fields)})"

    structs = [
        build_struct(position, *column) for position, column in enumerate(df.dtypes)
    ]
    unpivoted_df = df.selectExpr(f"inline(array({', '.join(structs)}))")
    distinct_df = unpivoted_df.dropna(how="all", subset=list(slots)).distinct()
    return distinct_df.groupBy("position").agg(F.count("*").alias("distinct_count"))


def _row_hash(cols: Sequence[str], strip_cols: Sequence[str] = ()) -> Column:
    """Return a 64-bit row hash, used to avoid shuffling wide columns.

    64 bits are enough because rows are only compared within the same line or order.
    Spark's hash skips nulls, so a null mask is hashed too.
    """
    null_mask = F.array(*map(F.isnull, cols))
    return F.xxhash64(
        null_mask, *[strip_whitespace(F.col(c)) if c in strip_cols else c for c in cols]
    )


def _metric_struct(metric: str, subject: str, value: Column) -> Column:
    return F.struct(
        F.lit(metric).alias("metric"),
        F.lit(subject).alias("subject"),
        as_double(value).alias("value"),
    )
