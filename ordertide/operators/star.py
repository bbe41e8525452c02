"""The star schema: a denormalised fact table and product, region and date dimensions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordertide.frames import null_safe_join
from ordertide.functions.numbers import from_cents, zero_if_null, sum_cents
from ordertide.operators.features import HIGH, add_features
from ordertide.operators.ranking import with_row_number
from ordertide.operators.roles import Roles, descriptive_columns
from ordertide.policy import DEFAULT_POLICY, Policy

# Columns copied from the source order line, followed by the full list of fact table columns.
SOURCE_COLUMNS = (
    "line_id",
    "order_date",
    "ship_mode",
    "product_type",
    "product_name",
    "market",
    "country",
    "sales",
    "quantity",
    "profit",
)
FACT_COLUMNS = (
    *SOURCE_COLUMNS,
    "delivery_delay_days",
    "is_late_delivery",
    "revenue_per_unit",
    "profit_margin_pct",
    "stockout_risk_score",
    "stockout_risk_tier",
    "order_year",
    "order_month",
    "order_quarter",
    "order_week",
)

DAY_NAMES = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]


def build_fact(
    lines: DataFrame, roles: Roles | None = None, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Build one fact row per order line. Amounts keep their type, so decimals still sum exactly."""
    roles = roles or Roles.detect(lines.schema)
    return select_fact(add_features(lines, roles, policy), roles)


def select_fact(
    enriched_df: DataFrame, roles: Roles, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Select the fact columns and any ``extra_cols`` from lines already enriched with features.

    Business columns get their standard names, so every report works with any source schema.
    """
    column_mapping = {
        name: name if name in enriched_df.columns else None for name in FACT_COLUMNS
    }
    column_mapping.update(
        descriptive_columns(enriched_df.schema),
        order_date=roles.order_date,
        product_type=roles.product,
        market=roles.region,
        sales=roles.sales,
        quantity=roles.quantity,
        profit=roles.profit,
    )
    select_exprs = [
        f"`{source}` AS {name}" for name, source in column_mapping.items() if source
    ]
    return enriched_df.selectExpr(*select_exprs, *extra_cols)


def build_dimension(
    lines: DataFrame, value_col: str, id_col: str, first_seen: str
) -> DataFrame:
    """Assign consecutive surrogate keys to distinct values, ordered by minimum ``first_seen``.

    Keys do not depend on the physical row layout, and the dimension may be of any size.
    """
    values = _first_occurrences(lines, value_col, first_seen)
    return with_row_number(values, ["earliest", value_col], id_col).select(
        id_col, value_col
    )


def new_dimension_rows(
    existing_df: DataFrame,
    lines: DataFrame,
    value_col: str,
    id_col: str,
    first_seen: str,
) -> DataFrame:
    """Build dimension rows for values not yet in ``existing_df``, continuing its id sequence."""
    values = _first_occurrences(lines, value_col, first_seen)
    new_values = null_safe_join(
        values, existing_df.select(value_col), [value_col], "left_anti"
    )
    next_id = existing_df.agg(zero_if_null(F.max(id_col) + 1)).first()[0]
    return with_row_number(new_values, ["earliest", value_col], id_col, next_id).select(
        id_col, value_col
    )


def dim_product(
    lines: DataFrame, product: str = "product_type", first_seen: str = "line_id"
) -> DataFrame:
    """Assign each ``product_type`` a zero-based ``product_id`` in order of first appearance."""
    values = lines.select(F.col(product).alias("product_type"), first_seen)
    return build_dimension(values, "product_type", "product_id", first_seen)


def dim_region(
    lines: DataFrame, region: str = "market", first_seen: str = "line_id"
) -> DataFrame:
    """Assign each ``market`` a zero-based ``region_id`` in order of first appearance."""
    values = lines.select(F.col(region).alias("market"), first_seen)
    return build_dimension(values, "market", "region_id", first_seen)


def dim_date(lines: DataFrame, order_date: str = "order_date") -> DataFrame:
    """Return the distinct order timestamps in ascending order, with their calendar attributes."""
    dates = (
        lines.select(F.col(order_date).alias("date"))
        .dropna()
        .distinct()
        .orderBy("date")
    )
    date_parts = {
        "year": F.year,
        "quarter": F.quarter,
        "month": F.month,
        "week": F.weekofyear,
        "day": F.dayofmonth,
    }
    return dates.select(
        "date",
        *[
            extract("date").cast("long").alias(name)
            for name, extract in date_parts.items()
        ],
        F.get(F.lit(DAY_NAMES), F.weekday("date")).alias("day_of_week"),
    )


def totals_by_dimension(
    fact: DataFrame, products: DataFrame, regions: DataFrame, dates: DataFrame
) -> DataFrame:
    """Aggregate line counts and sales by dimension ids and year to check referential integrity.

    Facts are aggregated before each join to avoid skew from a dominant category, market or
    timestamp. Facts with no matching dimension row get a null id.
    """
    keys = ["product_type", "market"]
    sums = [F.sum(name).alias(name) for name in ("line_count", "cents")]
    by_date = fact.groupBy(*keys, F.col("order_date").alias("date")).agg(
        F.count("*").alias("line_count"), sum_cents(fact, "sales").alias("cents")
    )
    by_year = by_date.join(dates, "date", "left").groupBy(*keys, "year").agg(*sums)
    with_product = null_safe_join(by_year, products, ["product_type"], "left")
    return null_safe_join(with_product, regions, ["market"], "left").select(
        "product_id",
        "region_id",
        "year",
        "line_count",
        from_cents("cents").alias("total_sales"),
    )


def control_totals(fact: DataFrame) -> DataFrame:
    """Total rows, distinct lines, sales, late and high-risk lines per month for reconciliation."""
    return fact.groupBy(F.col("order_year").cast("long"), "order_month").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("line_id").alias("line_count"),
        from_cents(sum_cents(fact, "sales")).alias("total_sales"),
        F.sum("is_late_delivery").alias("late_lines"),
        F.count_if(F.col("stockout_risk_tier") == HIGH).alias("high_risk_lines"),
    )


def _first_occurrences(lines: DataFrame, value_col: str, first_seen: str) -> DataFrame:
    """Return each value's ``earliest`` position, either a number or a (file, record) struct.

    Spark uses sort-based aggregation for the minimum of a struct, so lines are first reduced to
    one row per value and file with a hash aggregation on the record number.
    """
    position_type = lines.schema[first_seen].dataType
    if isinstance(position_type, StructType):
        file, record = (F.col(first_seen)[name] for name in position_type.names)
        per_file = lines.groupBy(value_col, file.alias("file")).agg(
            F.min(record).alias("record")
        )
        lines = per_file.select(value_col, F.struct("file", "record").alias(first_seen))
    return lines.groupBy(value_col).agg(F.min(first_seen).alias("earliest"))
