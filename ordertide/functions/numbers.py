"""Division, exact sums and rounding that are deterministic under any partitioning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, DoubleType, FloatType

FLOAT_PRECISION_DECIMALS = 10


def is_floating(data_type: DataType) -> bool:
    """Check for a floating-point type, which can hold NaN and whose sums depend on row order."""
    return isinstance(data_type, (DoubleType, FloatType))


def finite(name: str) -> Column:
    """Cast a column to double; null if infinite or NaN, which Spark sorts above infinity."""
    return F.expr(f"if(abs(double(`{name}`)) < double('inf'), double(`{name}`), NULL)")


def to_cents(df: DataFrame, name: str) -> Column:
    """Convert an amount to cents as a double. Decimals of scale 2 or less give whole numbers."""
    scaled = f"double(`{name}`) * 100"
    return F.expr(
        f"rint({scaled})" if _has_whole_cents(df.schema[name].dataType) else scaled
    )


def sum_cents(df: DataFrame, name: str, where: Column | None = None) -> Column:
    """Sum a column in cents as a double, optionally only over rows matching ``where``.

    Monetary decimals are summed as integers, which is exact in any order and several times
    faster than summing decimals. Only the final total is cast to double.
    """
    cents = to_cents(df, name) if where is None else F.when(where, to_cents(df, name))
    is_money = _is_money(df.schema[name].dataType)
    return as_double(F.sum(cents.cast("bigint") if is_money else cents))


def from_cents(total_cents: Column | str) -> Column:
    """Convert a total in cents to an amount, treating a null (empty) sum as 0."""
    return zero_if_null(total_cents) / 100


def exact_sum(df: DataFrame, name: str) -> Column:
    """Sum a column as a decimal or an integer, so that downstream arithmetic stays exact.

    Whole cents are summed as integers. Floats keep eight decimal places, with the sub-cent part
    summed separately, so row order cannot move a total across a rounding tie.
    """
    data_type = df.schema[name].dataType
    scaled = f"double(`{name}`) * 100"
    if is_floating(data_type):
        # Floats too large for cent precision could overflow bigint, so they are summed as doubles.
        has_cent_precision = f"abs({scaled}) < 1e15"
        regular_sum = f"CAST(sum(bigint(rint({scaled}) * int({has_cent_precision}))) AS decimal(19, 0))"
        large_sum = (
            f"CAST(sum(if({has_cent_precision}, 0, rint({scaled}))) AS decimal(27, 0))"
        )
        sub_cent_sum = (
            f"CAST(sum(rint(({scaled} - rint({scaled})) * 1e6)) AS decimal(20, 0))"
        )
        return F.expr(
            f"({regular_sum} + {large_sum}) * 0.01 + {sub_cent_sum} * 0.00000001"
        )
    money_sum = f"CAST(sum(bigint(rint({scaled}))) AS decimal(28, 0)) * 0.01"
    return F.expr(money_sum) if _is_money(data_type) else F.sum(name)


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def as_double(value: Column | str) -> Column:
    """Cast a column, given as a ``Column`` or by name, to double."""
    return (
        F.expr(f"CAST(`{value}` AS double)")
        if isinstance(value, str)
        else value.cast("double")
    )


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a double; null on division by zero."""
    return F.try_divide(as_double(numerator), as_double(denominator))


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``100 * numerator / denominator`` as a double; null on division by zero."""
    return F.try_divide(as_double(numerator) * 100, as_double(denominator))


def exact_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide decimals or integers, accurate to 16 decimal places at any magnitude.

    A double loses cents in very large totals and Spark's decimal division keeps as few as six
    decimal places, so the integer quotient and the fractional part are computed separately.
    """
    remainder = F.try_mod(numerator, denominator)
    quotient = F.try_divide((numerator - remainder).cast("decimal(38,0)"), denominator)
    return quotient.cast("decimal(21,0)") + ratio(remainder, denominator).cast(
        "decimal(17,16)"
    )


def round_float_noise(value: Column) -> Column:
    """Round off floating-point error, so that ties and thresholds compare exactly."""
    return F.round(value, FLOAT_PRECISION_DECIMALS)


def round_half_up(value: Column, decimals: int) -> Column:
    """Round to a double, with ties away from zero: the convention for planning reports."""
    return F.round(round_float_noise(value), decimals).cast("double")


def round_half_even(value: Column, decimals: int) -> Column:
    """Round to a double, with ties to even: the convention for KPIs and model metrics."""
    return F.bround(round_float_noise(value), decimals).cast("double")


def decimals_as_doubles(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double for output. Call only after all exact arithmetic is done."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: as_double(name) for name in decimal_cols})


def _has_whole_cents(data_type: DataType) -> bool:
    return isinstance(data_type, DecimalType) and data_type.scale <= 2


def _is_money(data_type: DataType) -> bool:
    """Check whether the type holds only whole cents, small enough to be exact in a double."""
    return _has_whole_cents(data_type) and data_type.precision - data_type.scale <= 13
