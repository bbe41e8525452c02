"""Detect the seven business columns of an order table by name."""

import re
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from ordertide.errors import SchemaError

NUMBER, DATE, TEXT = "number", "date", "text"

# Maps each role to a regex for normalised column names and its accepted types, in order of
# preference. Products and regions fall back to numeric codes if no text column matches.
ROLE_RULES = {
    "sales": ("sales|revenue|amount", [NUMBER]),
    "order_date": ("order.*date|date.*order", [DATE]),
    "ship_date": ("ship|delivery|dispatch", [DATE]),
    "product": ("product|category|type", [TEXT, NUMBER]),
    "region": ("region|market|country|city", [TEXT, NUMBER]),
    "quantity": ("qty|quantity|units", [NUMBER]),
    "profit": ("profit", [NUMBER]),
}

# Name patterns for text columns that have no role but are used as grouping keys in reports.
DESCRIPTIVE_PATTERNS = {
    "ship_mode": "ship.*mode",
    "product_name": "product.*name",
    "country": "country",
}

# Name patterns for text columns holding dates, and for numeric identifiers that are not measures.
DATE_NAME_PATTERN = "date|time"
IDENTIFIER_NAME_PATTERN = "(^|_)(id|no)$"


@dataclass(frozen=True)
class Roles:
    """The column name for each role, or ``None``. Outputs that need a missing role are omitted."""

    sales: str | None = None
    order_date: str | None = None
    ship_date: str | None = None
    product: str | None = None
    region: str | None = None
    quantity: str | None = None
    profit: str | None = None

    @classmethod
    def detect(cls, schema: StructType, **overrides: str | None) -> "Roles":
        """Map each role to the first column with a matching name and a compatible type.

        The type check prevents ``ship_mode`` from being selected as the ship date, which would
        silently drop the delay features. ``overrides`` map roles to columns explicitly.
        """
        unknown_cols = [
            name for name in overrides.values() if name and name not in schema.names
        ]
        if unknown_cols:
            raise SchemaError(f"no such column: {', '.join(unknown_cols)}")
        detected = {
            role: _first_matching_column(schema, *rule)
            for role, rule in ROLE_RULES.items()
        }
        return cls(**{**detected, **overrides})


def select_role_columns(df: DataFrame, roles: Roles | None = None) -> DataFrame:
    """Select the business columns present in ``df``, aliased to their role names."""
    columns = asdict(roles or Roles.detect(df.schema))
    return df.select(
        [F.col(name).alias(role) for role, name in columns.items() if name]
    )


def is_amount(name: str) -> bool:
    """Return whether a normalised column name matches the sales, quantity or profit pattern."""
    patterns = [pattern for pattern, kinds in ROLE_RULES.values() if kinds == [NUMBER]]
    return any(re.search(pattern, name) for pattern in patterns)


def descriptive_columns(schema: StructType) -> dict[str, str | None]:
    """Resolve each ``DESCRIPTIVE_PATTERNS`` column by exact name, then by first pattern match."""
    return {
        name: (
            name
            if name in schema.names
            else _first_matching_column(schema, pattern, [TEXT])
        )
        for name, pattern in DESCRIPTIVE_PATTERNS.items()
    }


def role_position(names: Column | str, role: str) -> Column:
    """Return the index of the first match for ``role`` in an array of normalised names."""
    pattern, _ = ROLE_RULES[role]
    return _index_of(F.transform(names, lambda name: name.rlike(pattern)), True)


def first_matching_position(
    columns: Column | str, pattern: str, kinds: list[str]
) -> Column:
    """Apply the ``Roles.detect`` matching rule to an array column of ``name, kind`` structs."""
    matching_kinds = F.transform(
        columns, lambda c: F.when(c["name"].rlike(pattern), c["kind"])
    )
    return F.coalesce(*[_index_of(matching_kinds, kind) for kind in kinds]).cast("int")


def _index_of(values: Column, target: object) -> Column:
    return F.nullif(F.array_position(values, target), F.lit(0)) - 1


def _first_matching_column(
    schema: StructType, pattern: str, kinds: list[str]
) -> str | None:
    matches = [field for field in schema if re.search(pattern, field.name)]
    candidates = [
        field.name
        for kind in kinds
        for field in matches
        if _kind(field.dataType) == kind
    ]
    return candidates[0] if candidates else None


def _kind(data_type: DataType) -> str | None:
    if isinstance(data_type, NumericType):
        return NUMBER
    if isinstance(data_type, (TimestampNTZType, TimestampType, DateType)):
        return DATE
    return TEXT if isinstance(data_type, StringType) else None
