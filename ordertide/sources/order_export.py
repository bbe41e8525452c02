"""Parse the Latin-1 CSV order export into typed rows and quarantined lines.

Lines are parsed independently, so files of any size can be split across tasks and batch and
streaming reads share the same code.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordertide.errors import CorruptInputError, SchemaError, MissingInputError
from ordertide.frames import with_column_no_pushdown
from ordertide.functions.csv_fields import (
    field_at,
    is_number,
    decode_latin1,
    split_fields,
    null_if_marker,
)
from ordertide.functions.notations import STRICT_FORMATS, FormatPatterns
from ordertide.functions.text import normalize_names
from ordertide.sources import files

# Raw header fields of the standard export, mapped to their Spark SQL types.
STANDARD_HEADER = {
    "Line ID": "bigint",
    "Order ID": "bigint",
    " Order Date ": "string",
    "Ship Date": "string",
    "Ship Mode": "string",
    "Product Type": "string",
    "Product Name": "string",
    "MARKET": "string",
    "Country": "string",
    "Sales$": "double",
    "Quantity": "bigint",
    "Profit$": "double",
    "Discount Rate": "double",
    "Lead Time": "bigint",
    "Note": "string",
}
STANDARD_COLUMNS = dict(
    zip(normalize_names(list(STANDARD_HEADER)), STANDARD_HEADER.values())
)
HEADER_START = "Line ID,"

# Struct column recording why a parsed line is not an order. The hyphen prevents collisions with
# normalised column names.
QUARANTINED = "set-aside"

# Sentinel character that cannot occur in Latin-1 text.
_END_MARKER = "∎"


@dataclass(frozen=True)
class OrderExport:
    """An export's non-empty ``lines`` and its ``columns``, a mapping of name to type.

    Each line has ``record_no``, ``file_name``, ``line_text``, ``is_header`` and ``fields`` (null
    if the quoting is malformed). For lines read from files, ``record_no`` is only an ordering key
    until ``with_file_positions`` converts it to a line number.
    """

    lines: DataFrame
    columns: dict[str, str]
    notations: FormatPatterns = STRICT_FORMATS
    # All source lines, including empty ones, with the input split each was read from.
    origins: DataFrame | None = None

    @classmethod
    def from_landed_lines(
        cls, landed_df: DataFrame, notations: FormatPatterns = STRICT_FORMATS
    ) -> "OrderExport":
        """Build a standard export from a table or stream of ``record_no, file_name, content``."""
        line_text = decode_latin1("content").alias("line_text")
        lines_df = landed_df.filter("length(content) > 0").select(
            "record_no", "file_name", line_text
        )
        is_header = F.col("line_text").startswith(HEADER_START)
        return cls(
            _split_fields(lines_df).withColumn("is_header", is_header),
            STANDARD_COLUMNS,
            notations,
        )

    @classmethod
    def from_csv_files(
        cls,
        spark: SparkSession,
        path: str,
        is_amount: Callable[[str], bool] = lambda name: False,
        multiline: bool = False,
        notations: FormatPatterns = STRICT_FORMATS,
    ) -> "OrderExport":
        """Read a CSV file, or a directory of CSV files with the same header.

        For a non-standard header, a column is inferred as numeric if all its values are numeric.
        Columns matched by ``is_amount`` need only a majority, and lines with non-numeric values
        in them are rejected.

        With ``multiline``, Spark's CSV reader parses the records. They may then span lines and
        contain stray quotes, but each file is read by a single task.
        """
        files.require_path(spark, path, "order export")
        source_df = _read_text_lines(spark, path)
        lines_df = _split_fields(source_df.filter("line_text != ''"))
        header = _read_first_header(lines_df, path)
        if multiline:
            source_df = lines_df = _read_multiline_records(spark, path, len(header))
        lines_df = lines_df.withColumn(
            "is_header", F.col("fields").eqNullSafe(F.lit(header))
        )
        column_names = normalize_names(header)
        column_types = STANDARD_COLUMNS
        if column_names != list(STANDARD_COLUMNS):
            column_types = _infer_types(
                lines_df.filter("NOT is_header"), column_names, is_amount, notations
            )
        return cls(lines_df, column_types, notations, source_df)

    def parsed(self, *leading_cols: Column | str) -> DataFrame:
        """Return ``leading_cols``, the typed fields and the ``QUARANTINED`` struct for each line.

        Valid and invalid lines share one DataFrame, so a job can parse the text once and then
        split it with ``filter_accepted`` and ``rejected``.
        """
        reason = F.expr(f"""CASE WHEN is_header THEN 'header'
            WHEN fields IS NULL THEN 'bad_quoting'
            WHEN size(fields) > {len(self.columns)} THEN 'too_many_fields'
            WHEN bad_column IS NOT NULL THEN 'bad_number' END""")
        typed_cols = [
            field_at(position).try_cast(data_type).alias(name)
            for position, (name, data_type) in enumerate(self.columns.items())
        ]
        bad_column = F.expr("if(reason = 'bad_number', bad_column, NULL) AS bad_column")
        quarantine_record = F.struct(
            "record_no", "file_name", "reason", bad_column, "line_text"
        )
        return (
            self.lines.withColumn("bad_column", self._bad_column())
            .withColumn("reason", reason)
            .select(
                *leading_cols,
                *typed_cols,
                F.when(F.isnotnull("reason"), quarantine_record).alias(QUARANTINED),
            )
        )

    def with_file_positions(self, lines_df: DataFrame) -> DataFrame:
        """Replace ``record_no`` with the 1-based line number in its file, across input splits.

        This requires counting the lines in every split, so use it only for the few lines that
        users need to locate.
        """
        if self.origins is None:
            return lines_df
        splits_df = self.origins.groupBy(
            F.col("file_name").alias("file"), "split_start"
        ).agg(F.min("record_no").alias("first_no"), F.count("*").alias("lines"))
        running_count = F.sum("lines").over(
            Window.partitionBy("file").orderBy("split_start")
        )
        same_file_and_partition = (
            "file_name = file AND record_no >> 33 = first_no >> 33"
        )
        in_range = "record_no - first_no BETWEEN 0 AND lines - 1"
        offsets_df = splits_df.withColumn("so_far", running_count)
        joined_df = lines_df.join(
            offsets_df, F.expr(f"{same_file_and_partition} AND {in_range}")
        )
        line_number = F.expr("so_far - lines + record_no - first_no + 1")
        return joined_df.withColumn("record_no", line_number).select(lines_df.columns)

    def _bad_column(self) -> Column:
        """Return the name of the first numeric column with an invalid value, or null."""
        checks = [
            F.when(~is_number(field_at(position), data_type, self.notations), name)
            for position, (name, data_type) in enumerate(self.columns.items())
            if data_type != "string"
        ]
        return F.coalesce(*checks, F.lit(None).cast("string"))


def filter_accepted(parsed_df: DataFrame) -> DataFrame:
    """Return the valid order rows, without the quarantine column."""
    return parsed_df.filter(F.col(QUARANTINED).isNull()).drop(QUARANTINED)


def rejected(parsed_df: DataFrame) -> DataFrame:
    """Return rejected lines with the first matching ``reason`` and, for bad numbers, the column."""
    return parsed_df.filter(F.col(QUARANTINED)["reason"] != "header").select(
        f"{QUARANTINED}.*"
    )


def require_shared_header(parsed_df: DataFrame, file_name: Column) -> None:
    """Raise ``SchemaError`` if any file lacks the header used to parse the export."""
    is_header = F.col(QUARANTINED)["reason"] == "header"
    header_counts_df = parsed_df.groupBy(file_name).agg(
        F.count_if(is_header).alias("headers")
    )
    mismatched_file = header_counts_df.filter("headers = 0").first()
    if mismatched_file:
        raise SchemaError(
            f"{mismatched_file[0]} does not have the header of the export's other files"
        )


def check_rejection_rate(
    parsed_df: DataFrame, count_col: str, max_rejected_pct: float
) -> None:
    """Raise ``CorruptInputError`` if the rejection rate, weighted by ``count_col``, is too high."""
    reason_counts = dict(
        parsed_df.groupBy(F.col(QUARANTINED)["reason"]).sum(count_col).collect()
    )
    reason_counts.pop("header", None)
    num_valid = reason_counts.pop(None, 0)
    num_rejected = sum(reason_counts.values())
    if 100 * num_rejected > max_rejected_pct * (num_valid + num_rejected):
        raise CorruptInputError(
            f"{num_rejected} of {num_valid + num_rejected} lines are bad, more than {max_rejected_pct:g}%: {reason_counts}"
        )


def _split_fields(lines_df: DataFrame) -> DataFrame:
    """Add the ``fields`` column. Embedded line breaks are treated as malformed quoting."""
    line_text = F.col("line_text")
    fields = F.when(
        ~line_text.contains("\r") & ~line_text.contains("\n"), split_fields(line_text)
    )
    return with_column_no_pushdown(lines_df, "fields", fields)


def _provenance_columns() -> list[Column]:
    """Return provenance columns for a file source. ``record_no`` is consecutive within a split."""
    return [
        F.monotonically_increasing_id().alias("record_no"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
    ]


def _read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read Latin-1 text files as lines terminated by LF or CRLF."""
    without_cr = F.expr(
        r"left(binary(value), octet_length(value) - int(endswith(value, '\r')))"
    )
    lines_df = spark.read.text(path, lineSep="\n")
    return lines_df.select(
        *_provenance_columns(), decode_latin1(without_cr).alias("line_text")
    )


def _read_multiline_records(
    spark: SparkSession, path: str, num_columns: int
) -> DataFrame:
    """Read records with Spark's CSV reader. Records wider than the header get one extra field.

    The reader puts the raw text of records with the wrong field count in the corrupt record
    column. That text is reparsed with a sentinel field appended, which is dropped if and only if
    the record has more fields than the header.
    """
    field_names = [f"field_{position}" for position in range(num_columns)]
    schema = ", ".join(f"{name} string" for name in field_names)
    dialect = {"escape": '"'}
    records_df = spark.read.csv(
        path,
        schema=f"{schema}, misfit string",
        columnNameOfCorruptRecord="misfit",
        encoding="ISO-8859-1",
        multiLine=True,
        **dialect,
    ).select(*_provenance_columns(), "*")
    reparsed = F.from_csv(F.concat("misfit", F.lit(f",{_END_MARKER}")), schema, dialect)
    has_marker = F.array_contains(F.array_compact(F.array("marked.*")), _END_MARKER)
    has_extra_fields = F.isnotnull("misfit") & ~has_marker
    fields = F.when(has_extra_fields, F.array(*field_names, "misfit")).otherwise(
        F.array(*field_names)
    )
    whitespace_options = {
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
    serialized = F.to_csv(F.struct(*field_names), dialect | whitespace_options)
    line_text = F.coalesce(F.btrim("misfit", F.lit("\r\n")), serialized)
    derived_cols = {"fields": fields, "line_text": line_text}
    return (
        records_df.withColumn("marked", reparsed)
        .withColumns(derived_cols)
        .drop(*field_names)
    )


def _read_first_header(lines_df: DataFrame, path: str) -> list[str]:
    """Return the header fields from the first line of one of the files."""
    header = lines_df.filter("split_start = 0").first()
    if not header:
        raise MissingInputError(f"the order export at {path} is empty")
    if header.fields is None:
        raise SchemaError(
            f"the header at {path} has a stray quote: {header.line_text!r}"
        )
    return header.fields


def _infer_types(
    lines_df: DataFrame,
    column_names: list[str],
    is_amount: Callable[[str], bool],
    notations: FormatPatterns,
) -> dict[str, str]:
    """Infer each column's type from all of its values in a single pass."""
    cells_df = lines_df.filter(F.size("fields") <= len(column_names)).select(
        F.posexplode("fields")
    )
    value = null_if_marker("col")
    counts_df = cells_df.groupBy("pos").agg(
        F.count(value).alias("values"),
        F.count_if(is_number(value, "double", notations)).alias("numbers"),
        F.count_if(is_number(value, "bigint", notations)).alias("integers"),
    )
    column_types = dict.fromkeys(column_names, "string")
    for position, num_values, num_numeric, num_integers in counts_df.collect():
        name = column_names[position]
        if num_numeric and (
            num_numeric == num_values
            or (is_amount(name) and 2 * num_numeric > num_values)
        ):
            column_types[name] = "bigint" if num_integers == num_numeric else "double"
    return column_types
