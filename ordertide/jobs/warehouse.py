"""Read and write the star schema in a warehouse folder."""

from collections.abc import Sequence
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ordertide.errors import InputError, require_columns
from ordertide.operators import star
from ordertide.operators.features import STANDARD_ROLES, add_features
from ordertide.operators.roles import Roles
from ordertide.policy import DEFAULT_POLICY, Policy
from ordertide.session import run_concurrently, unless_configured
from ordertide.sources import feeds, files
from ordertide.sources.store import FULL_TABLE_LABEL, Table

FACT = "fact_orders"
STAR_TABLES = (FACT, "dim_product", "dim_region", "dim_date")

# Keep one writer open per year partition so tasks can skip sorting rows before writing.
_WRITE_YEARS_UNSORTED = {"spark.sql.maxConcurrentOutputFileWriters": "16"}


def build_star(
    spark: SparkSession, history: str, warehouse: str, policy: Policy = DEFAULT_POLICY
) -> None:
    """Build and write the fact table and three dimension tables from an order history."""
    lines_df = feeds.read_feed(spark, history, "order_history")
    write_star_schema(
        add_features(lines_df, STANDARD_ROLES, policy),
        STANDARD_ROLES,
        warehouse,
        "line_id",
    )


def write_star_schema(
    enriched_df: DataFrame,
    roles: Roles,
    warehouse: str,
    first_seen: str,
    passthrough_columns: Sequence[str] = (),
    label: str = FULL_TABLE_LABEL,
) -> None:
    """Overwrite the star schema tables from order lines enriched with features.

    Surrogate keys are assigned in ``first_seen`` column order. A dimension whose role has no
    source column is unpublished, so a stale version from an earlier load is not read as current.
    """
    spark = enriched_df.sparkSession
    dimensions = {
        "dim_product": (
            roles.product,
            partial(star.dim_product, first_seen=first_seen),
        ),
        "dim_region": (roles.region, partial(star.dim_region, first_seen=first_seen)),
        "dim_date": (roles.order_date, star.dim_date),
    }

    def write_dimension(name: str) -> None:
        source_column, build_dimension = dimensions[name]
        table = Table(spark, warehouse, name)
        if source_column:
            table.replace(build_dimension(enriched_df, source_column))
        else:
            table.withdraw()

    fact = star.select_fact(enriched_df, roles, passthrough_columns)
    dimension_writes = [partial(write_dimension, name) for name in dimensions]
    run_concurrently(
        spark, [partial(store_fact, fact, warehouse, label), *dimension_writes]
    )


def store_fact(fact: DataFrame, warehouse: str, label: str = FULL_TABLE_LABEL) -> None:
    """Overwrite the fact table, partitioned by ``order_year`` if present for partition pruning."""
    partition_columns = ["order_year"] if "order_year" in fact.columns else []
    with unless_configured(fact.sparkSession, _WRITE_YEARS_UNSORTED):
        Table(fact.sparkSession, warehouse, FACT).replace(
            fact, label, partition_columns
        )


def read_fact(spark: SparkSession, warehouse: str, *required_columns: str) -> DataFrame:
    """Read the fact table, raising if it has no complete version or lacks a required column."""
    table = Table(spark, warehouse, FACT)
    fact = table.read()
    require_columns(fact, *required_columns, table=f"the fact table at {table.path}")
    return fact


def read_star_schema(spark: SparkSession, warehouse: str) -> dict[str, DataFrame]:
    """Return the fact table and any existing dimension tables, keyed by name."""
    tables = [Table(spark, warehouse, name) for name in STAR_TABLES]
    return {
        table.name: table.read()
        for table in tables
        if table.name == FACT or table.exists()
    }


def run_sql(spark: SparkSession, warehouse: str, statement: str) -> DataFrame:
    """Register the star schema tables as temp views by name and run a Spark SQL statement."""
    for name, df in read_star_schema(spark, warehouse).items():
        df.createOrReplaceTempView(name)
    try:
        return spark.sql(statement)
    except AnalysisException as error:
        raise InputError(error.getMessage().strip().splitlines()[0]) from error


def list_folders(spark: SparkSession, output: str) -> DataFrame:
    """List the current and superseded data folders of each table in ``output``."""
    files.require_path(spark, output, "output folder")
    tables = [
        Table(spark, output, name)
        for name in sorted(files.list_child_names(spark, output))
    ]
    rows = [
        (table.name, state, folder)
        for table in tables
        for state, folders in [
            ("current", table.folders()),
            ("superseded", table.superseded_folders()),
        ]
        for folder in folders
    ]
    return spark.createDataFrame(rows, "table string, state string, folder string")
