"""Clean an order table of any schema: deduplicate, parse dates, impute nulls and trim text."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from ordertide.frames import row_hash
from ordertide.functions.dates import parse_timestamp
from ordertide.functions.notations import STRICT_FORMATS, FormatPatterns
from ordertide.functions.numbers import finite, is_floating
from ordertide.functions.text import normalize_names, strip_whitespace, tidied
from ordertide.operators.medians import missing_counts_and_medians
from ordertide.operators.roles import DATE_NAME_PATTERN, IDENTIFIER_NAME_PATTERN
from ordertide.sources.scratch import Scratch

# Tracking columns. The hyphen prevents collisions with normalised column names.
FIRST_SEEN = "first-seen"
COPIES = "copy-count"
UNPARSED = "unparsed-dates"


class ImputationStats(NamedTuple):
    """A measure's missing value count and the median used for imputation."""

    missing: int
    median: float | None


@dataclass(frozen=True)
class CleaningResult:
    """The result of ``clean``.

    ``tracked`` holds the cleaned rows with their occurrence count in the input (``COPIES``) and,
    if the input had that column, the earliest ``FIRST_SEEN`` among the duplicates.
    """

    tracked: DataFrame
    gaps: dict[str, ImputationStats]

    @property
    def rows(self) -> DataFrame:
        """The cleaned rows without tracking columns."""
        return drop_tracking_columns(self.tracked)


def clean(df: DataFrame, scratch: Scratch | None = None) -> CleaningResult:
    """Normalise column names, drop exact duplicates, parse dates, impute medians and clean text.

    The order matters: duplicates do not bias the medians, and rows that differ only in padding
    are both kept. With ``scratch``, the deduplicated rows are staged there for reuse. Otherwise
    no copy is kept: medians are computed from the measures and a hash of each row, and the
    full-width shuffle is deferred until the result is read.
    """
    normalized = null_non_finite(normalize_headers(df))
    deduped = parse_dates(deduplicate_with_counts(normalized))
    if scratch:
        return impute_and_clean_text(scratch.stage(deduped))
    stats = {}
    if measures := measure_columns(normalized):
        with Scratch(df.sparkSession) as temp_scratch:
            deduped_measures = normalized.select(
                *measures, row_hash(normalized)
            ).distinct()
            stats = compute_imputation_stats(
                temp_scratch.stage(deduped_measures.select(measures))
            )
    return CleaningResult(
        clean_text_columns(fill_missing_values(deduped, stats)), stats
    )


def impute_and_clean_text(deduped: DataFrame) -> CleaningResult:
    """Impute medians and clean text in rows that have passed the earlier steps of ``clean``."""
    stats = compute_imputation_stats(deduped)
    return CleaningResult(
        clean_text_columns(fill_missing_values(deduped, stats)), stats
    )


def drop_tracking_columns(df: DataFrame) -> DataFrame:
    """Drop the columns that track row lineage."""
    return df.drop(FIRST_SEEN, COPIES, UNPARSED)


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename all columns using ``normalize_names``."""
    return df.toDF(*normalize_names(df.columns))


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def measure_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns, excluding identifiers and tracking columns."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType)
        and field.name not in (FIRST_SEEN, COPIES)
        and not re.search(IDENTIFIER_NAME_PATTERN, field.name)
    ]


def null_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinity with null, so null is the only missing value downstream."""
    float_columns = [field.name for field in df.schema if is_floating(field.dataType)]
    return df.withColumns({name: finite(name) for name in float_columns})


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Deduplicate rows, adding ``COPIES`` and keeping the earliest ``FIRST_SEEN`` if present."""
    dedup_keys = [name for name in df.columns if name != FIRST_SEEN]
    first_seen = (
        [F.min(FIRST_SEEN).alias(FIRST_SEEN)] if FIRST_SEEN in df.columns else []
    )
    return (
        null_non_finite(df)
        .groupBy(dedup_keys)
        .agg(F.count("*").alias(COPIES), *first_seen)
    )


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Deduplicate rows on all columns."""
    return null_non_finite(df).distinct()


def date_columns(df: DataFrame) -> list[str]:
    """Return the string columns with ``date`` or ``time`` in their name."""
    return [name for name in text_columns(df) if re.search(DATE_NAME_PATTERN, name)]


def parse_dates(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    formats: FormatPatterns = STRICT_FORMATS,
) -> DataFrame:
    """Parse ``columns`` (default: ``date_columns``) as timestamps. Invalid values become null."""
    columns = date_columns(df) if columns is None else columns
    trimmed = df.withColumns({name: strip_whitespace(F.col(name)) for name in columns})
    return trimmed.withColumns(
        {name: parse_timestamp(F.col(name), formats) for name in columns}
    )


def parse_dates_with_errors(
    df: DataFrame, formats: FormatPatterns = STRICT_FORMATS
) -> DataFrame:
    """Run ``parse_dates``, keeping the raw values that fail to parse in an ``UNPARSED`` struct."""
    columns = date_columns(df)
    if not columns:
        return df
    parsed = parse_dates(df.withColumn(UNPARSED, F.struct(*columns)), columns, formats)
    failures = [
        F.when(F.isnull(name), F.col(UNPARSED)[name]).alias(name) for name in columns
    ]
    return parsed.withColumn(UNPARSED, F.struct(*failures))


def clean_text_columns(df: DataFrame) -> DataFrame:
    """Replace nulls with ``Unknown`` and trim whitespace in every string column."""
    return df.withColumns({name: tidied(F.col(name)) for name in text_columns(df)})


def compute_imputation_stats(df: DataFrame) -> dict[str, ImputationStats]:
    """Compute missing value counts and medians, only for measures that have missing values."""
    counts_and_medians = missing_counts_and_medians(df, measure_columns(df))
    return {
        name: ImputationStats(*values) for name, values in counts_and_medians.items()
    }


def fill_missing_values(df: DataFrame, stats: dict[str, ImputationStats]) -> DataFrame:
    """Fill missing values. All measures are cast to double, since a median can be fractional."""
    measures = {name: finite(name) for name in measure_columns(df)}
    imputed = {
        name: F.coalesce(measures[name], F.lit(stat.median))
        for name, stat in stats.items()
    }
    return df.withColumns({**measures, **imputed})


def impute_medians(df: DataFrame) -> DataFrame:
    """Replace each measure's missing values with the exact median of its other values."""
    return fill_missing_values(df, compute_imputation_stats(df))
