"""Errors raised when a job's input is missing or malformed."""

from pyspark.sql import DataFrame


class InputError(Exception):
    """The input cannot be processed; the message names the offending path or column."""


class MissingInputError(InputError):
    """A file, directory or stored table does not exist."""


class SchemaError(InputError):
    """A table or CSV header is missing a required column or has ambiguous column names."""


class CorruptInputError(InputError):
    """Too much of the input is malformed for the rest to be trusted."""


def require_columns(
    df: DataFrame, *columns: str, table: str = "the fact table"
) -> None:
    """Raise ``SchemaError`` listing any ``columns`` that are missing from ``df``."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise SchemaError(f"{table} lacks the column(s) {', '.join(missing)}")
