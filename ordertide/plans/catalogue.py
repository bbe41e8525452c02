"""Registry of built-in queries, keyed by name."""

import inspect

from pyspark.sql import DataFrame, SparkSession

from ordertide.errors import InputError
from ordertide.plans import (
    estimates,
    forecasts,
    ingest,
    inventory,
    learning,
    logistics,
    preparation,
    reporting,
    sales_planning,
    star_schema,
    streams,
)
from ordertide.sources.store import Table

_MODULES = (
    ingest,
    preparation,
    star_schema,
    reporting,
    inventory,
    sales_planning,
    logistics,
    estimates,
    forecasts,
    learning,
    streams,
)

QUERIES = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def format_query_list() -> str:
    """List each query's name with its docstring indented below it."""
    return "\n".join(
        f"{name}\n    {inspect.getdoc(query)}" for name, query in QUERIES.items()
    )


def store_query(
    spark: SparkSession, query: str, data_dir: str, output: str
) -> DataFrame:
    """Run a built-in query, overwrite the table named after it and return the stored result."""
    if query not in QUERIES:
        raise InputError(
            f"no query is named {query}; there are {', '.join(sorted(QUERIES))}"
        )
    output_table = Table(spark, output, query)
    output_table.replace(QUERIES[query](spark, data_dir))
    return output_table.read()
