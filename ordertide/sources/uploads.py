"""Parse partner uploads, where each row holds a whole Latin-1 CSV file with its own header."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.frames import with_column_no_pushdown, posexplode_non_empty
from ordertide.functions.csv_fields import decode_latin1, split_fields
from ordertide.functions.text import normalized_name

LARGE_UPLOAD_BYTES = 1 << 20
RECORDS_PER_CHUNK = 1024

REJECTION_COLUMNS = ("file_id", "record_no", "reason", "line_text")

_FIRST_NON_EMPTY_LINE = r"\A(?:\r?\n)*+([^\n]*?)(?:\r?\n|\z)"


def with_headers(uploads_df: DataFrame) -> DataFrame:
    """Add each file's ``header`` line, its ``raw_names`` and their normalised ``names``.

    Both arrays are null if the header is missing or has malformed quoting.
    """
    header = F.regexp_extract(decode_latin1("content"), _FIRST_NON_EMPTY_LINE, 1)
    raw_names = F.when(F.col("header") != "", split_fields(F.col("header")))
    files_df = with_column_no_pushdown(
        uploads_df.withColumn("header", header), "raw_names", raw_names
    )
    return files_df.withColumn("names", F.transform("raw_names", normalized_name))


def filter_valid_headers(files_df: DataFrame) -> DataFrame:
    """Filter the output of ``with_headers`` to files with a parseable header."""
    return files_df.filter("raw_names IS NOT NULL")


def records(
    files_df: DataFrame, *passthrough_cols: str, keep_header: bool = False
) -> DataFrame:
    """Explode files with a valid header into one row per record.

    Each row has ``file_id``, a 1-based ``record_no``, ``line_text``, ``fields``, the header's
    ``width``, a nullable rejection ``reason`` and the file's ``passthrough_cols``. With
    ``keep_header``, the header is included as record 0.

    Small files are parsed without a shuffle. Only large files are chunked and repartitioned
    across tasks first.
    """
    file_cols = ["file_id", "width", *passthrough_cols]
    lines_df = (
        _split_into_chunks(
            filter_valid_headers(files_df).withColumn("width", F.size("raw_names")),
            file_cols,
        )
        .select("*", posexplode_non_empty("lines", "offset", "line_text"))
        .selectExpr(*file_cols, "bigint(first_no + offset) AS record_no", "line_text")
    )
    if not keep_header:
        lines_df = lines_df.filter(F.col("record_no") > 0)
    reason = F.when(F.col("fields").isNull(), "bad_quoting").when(
        F.size("fields") > F.col("width"), "too_many_fields"
    )
    parsed_df = with_column_no_pushdown(
        lines_df, "fields", split_fields(F.col("line_text"))
    )
    return parsed_df.withColumn("reason", reason)


def rejected_records(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid rows from ``records`` with their rejection reasons."""
    return parsed_df.filter(F.col("reason").isNotNull()).select(*REJECTION_COLUMNS)


def file_statuses(files_df: DataFrame) -> DataFrame:
    """Return each file's load status: ``loaded``, ``no_header`` or ``bad_header``."""
    status = (
        F.when(F.col("header") == "", "no_header")
        .when(F.col("raw_names").isNull(), "bad_header")
        .otherwise("loaded")
    )
    return files_df.select("file_id", "file_name", status.alias("status"), "header")


def _split_into_chunks(uploads_df: DataFrame, file_cols: list[str]) -> DataFrame:
    """Split files into arrays of non-empty ``lines``, each starting at record ``first_no``."""
    text = F.replace(decode_latin1("content"), F.lit("\r\n"), F.lit("\n"))
    lines = F.array_remove(F.split(text, "\n"), "").alias("lines")
    is_large = F.length("content") > LARGE_UPLOAD_BYTES
    small_files_df = uploads_df.filter(~is_large).select(
        *file_cols, F.lit(0).alias("first_no"), lines
    )
    chunks_df = (
        uploads_df.filter(is_large)
        .select(*file_cols, lines)
        .selectExpr(
            "*",
            f"explode(sequence(0, size(lines) - 1, {RECORDS_PER_CHUNK})) AS first_no",
        )
        .selectExpr(
            *file_cols,
            "first_no",
            f"slice(lines, first_no + 1, {RECORDS_PER_CHUNK}) AS lines",
        )
    )
    return small_files_df.unionByName(chunks_df.repartition("file_id", "first_no"))
