"""DataFrame helpers shared by the operators."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertide.functions.numbers import is_floating


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_column_no_pushdown(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column, blocking predicate pushdown so later filters do not recompute it.

    Catalyst pushes a filter below a projection by inlining the projected expression, once per
    reference. It cannot do so through a generator, even one that yields a single row.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def posexplode_non_empty(array_col: str, pos_alias: str, value_alias: str) -> Column:
    """Explode an expensive array column with 0-based positions. The array must never be empty.

    For a plain ``posexplode`` Catalyst adds a filter for empty arrays, which recomputes them.
    """
    return F.posexplode_outer(array_col).alias(pos_alias, value_alias)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality. Supports inner, left, semi and anti joins."""
    key_aliases = {key: f"other-{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def latest_per_key(df: DataFrame, keys: Sequence[str], *order_cols: str) -> DataFrame:
    """Return the latest row for each key, ranked by ``order_cols`` descending.

    Spark applies a rank limit both before and after the shuffle, so a skewed key shuffles only
    one row per input partition.
    """
    window = Window.partitionBy(*keys).orderBy(*[F.desc(name) for name in order_cols])
    ranked_df = df.withColumn("recency-rank", F.row_number().over(window))
    return ranked_df.filter(F.col("recency-rank") == 1).drop("recency-rank")


def unpivot_metrics(
    df: DataFrame, section: str, item: str, metrics: Sequence[str]
) -> DataFrame:
    """Unpivot ``metrics`` into ``section, item, metric, value`` rows, keeping null values."""
    metric_exprs = [f"double({name}) AS {name}" for name in metrics]
    wide_df = df.selectExpr(f"'{section}' AS section", f"{item} AS item", *metric_exprs)
    return wide_df.unpivot(["section", "item"], None, "metric", "value")


def row_hash(df: DataFrame) -> Column:
    """Return a 32-byte SHA-256 row hash with the same equality semantics as ``distinct``."""
    # Adding zero normalises -0.0 to 0.0. JSON distinguishes null from any string.
    values = [
        (df[i] + 0 if is_floating(field.dataType) else df[i]).alias(str(i))
        for i, field in enumerate(df.schema)
    ]
    micros_format = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    json_options = {
        "timestampFormat": f"{micros_format}XXXXX",
        "timestampNTZFormat": micros_format,
    }
    return F.unhex(F.sha2(F.to_json(F.struct(*values), json_options), 256))
