"""Features derived for every order line: calendar parts, delay, margin and stock-out risk."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.functions.dates import elapsed_days
from ordertide.functions.numbers import to_cents, finite, ratio
from ordertide.operators.roles import Roles
from ordertide.policy import DEFAULT_POLICY, Policy

# Stock-out risk tiers, in ascending order of score.
LOW, MEDIUM, HIGH = "Low", "Medium", "High"

# Maps each calendar feature to the SQL function that extracts it from the order date.
CALENDAR_PARTS = {
    "order_year": "year",
    "order_month": "month",
    "order_quarter": "quarter",
    "order_week": "weekofyear",
    "order_dayofweek": "weekday",
}

STANDARD_ROLES = Roles(
    sales="sales",
    order_date="order_date",
    ship_date="ship_date",
    product="product_type",
    region="market",
    quantity="quantity",
    profit="profit",
)


def add_features(
    lines: DataFrame,
    roles: Roles | None = None,
    policy: Policy = DEFAULT_POLICY,
    scale: Column | None = None,
) -> DataFrame:
    """Add every feature whose input columns are present in ``lines``.

    Evaluation is lazy, and Catalyst prunes features that a query does not use, including the
    extra scan for the risk statistics.
    """
    roles = roles or Roles.detect(lines.schema)
    if roles.sales and roles.quantity and scale is None:
        scale = _risk_statistics_subquery(lines, roles)
    if roles.order_date and roles.ship_date:
        lines = add_delivery(lines, roles, policy)
    if roles.sales and roles.quantity:
        lines = add_unit_revenue(lines, roles)
    if roles.sales and roles.profit:
        lines = add_margin(lines, roles)
    if roles.sales and roles.quantity:
        lines = add_stockout_risk(lines, roles, policy, scale)
    if roles.order_date:
        lines = add_calendar(lines, roles)
    return lines


def add_features_with_eager_stats(
    lines: DataFrame, roles: Roles, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Run ``add_features`` with risk statistics collected eagerly, for reuse across actions."""
    scale = (
        collect_risk_statistics(risk_statistics(lines, roles))
        if roles.sales and roles.quantity
        else None
    )
    return add_features(lines, roles, policy, scale)


def add_calendar(lines: DataFrame, roles: Roles = STANDARD_ROLES) -> DataFrame:
    """Add the order's year, month, quarter, ISO week and weekday, with Monday as 0."""
    exprs = {
        name: f"bigint({func}(`{roles.order_date}`))"
        for name, func in CALENDAR_PARTS.items()
    }
    return lines.withColumns({name: F.expr(sql) for name, sql in exprs.items()})


def add_delivery(
    lines: DataFrame, roles: Roles = STANDARD_ROLES, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Add the order-to-shipment delay in whole days, and the late flag."""
    delay = elapsed_days(roles.order_date, roles.ship_date)
    return add_late_flag(lines.withColumn("delivery_delay_days", delay), policy)


def add_late_flag(lines: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add or recompute the 0/1 late flag from ``delivery_delay_days``. A null delay is not late."""
    is_late = F.expr(f"if(delivery_delay_days > {policy.late_after_days}, 1L, 0L)")
    return lines.withColumn("is_late_delivery", is_late)


def add_unit_revenue(lines: DataFrame, roles: Roles = STANDARD_ROLES) -> DataFrame:
    """Add sales per unit; null for a zero quantity."""
    return lines.withColumn("revenue_per_unit", ratio(roles.sales, roles.quantity))


def add_margin(lines: DataFrame, roles: Roles = STANDARD_ROLES) -> DataFrame:
    """Add profit as a percentage of sales; null for zero sales.

    Dividing whole cents ensures that equal margins produce identical doubles, which keeps
    floating-point noise from affecting medians and their signs.
    """
    margin = F.try_divide(
        to_cents(lines, roles.profit) * 100, to_cents(lines, roles.sales)
    )
    return lines.withColumn("profit_margin_pct", margin)


def add_stockout_risk(
    lines: DataFrame,
    roles: Roles = STANDARD_ROLES,
    policy: Policy = DEFAULT_POLICY,
    scale: Column | None = None,
) -> DataFrame:
    """Add or recompute the risk score, z(quantity) - z(sales) to three decimals, and its tier.

    High quantity with low sales indicates cheap, fast-moving goods, which run out first. The
    z-scores use ``scale`` from ``collect_risk_statistics`` if given, and otherwise a scalar
    subquery over ``lines``.
    """
    quantity_z, sales_z = (
        f"(double(`{name}`) - `risk-scale`.{role}_mean) / `risk-scale`.{role}_spread"
        for role, name in _risk_inputs(roles).items()
    )
    # Small negative differences round to -0.0; adding zero normalises that to 0.0.
    score = F.expr(f"nanvl(rint(({quantity_z} - {sales_z}) * 1000) / 1000 + 0D, NULL)")
    return (
        lines.withColumn(
            "risk-scale",
            _risk_statistics_subquery(lines, roles) if scale is None else scale,
        )
        .withColumn("stockout_risk_score", score)
        .withColumn("stockout_risk_tier", risk_tier("stockout_risk_score", policy))
        .drop("risk-scale")
    )


def risk_tier(score: str, policy: Policy = DEFAULT_POLICY) -> Column:
    """Map a score column to its tier. Boundary values fall in the lower tier; null stays null."""
    return F.expr(f"""CASE WHEN {score} <= -{policy.tier_edge}D THEN '{LOW}'
        WHEN {score} <= {policy.tier_edge}D THEN '{MEDIUM}'
        WHEN {score} > {policy.tier_edge}D THEN '{HIGH}' END""")


def risk_statistics(lines: DataFrame, roles: Roles = STANDARD_ROLES) -> DataFrame:
    """Return one row with the means and sample standard deviations of quantity and sales.

    A constant column gets a null standard deviation. It is detected by comparing min and max,
    since merging partial variances can leave a tiny positive value instead of zero.
    """
    inputs = _risk_inputs(roles)
    values = lines.select([finite(name).alias(role) for role, name in inputs.items()])
    mean_exprs = [f"avg({role}) AS {role}_mean" for role in inputs]
    stddev_template = "if(min({0}) < max({0}), stddev_samp({0}), NULL) AS {0}_spread"
    return values.selectExpr(*mean_exprs, *map(stddev_template.format, inputs))


def collect_risk_statistics(statistics: DataFrame) -> Column:
    """Collect ``risk_statistics`` into a literal struct, to score across actions or in a stream."""
    values = statistics.first().asDict()
    return F.struct(
        *[F.lit(value).cast("double").alias(name) for name, value in values.items()]
    )


def _risk_statistics_subquery(lines: DataFrame, roles: Roles) -> Column:
    return risk_statistics(lines, roles).selectExpr("struct(*)").scalar()


def _risk_inputs(roles: Roles) -> dict[str, str]:
    return {"quantity": roles.quantity, "sales": roles.sales}
