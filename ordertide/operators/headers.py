"""Schema inference for partner uploads: column names, data types and business column roles.

Headers are processed as data rather than as the DataFrame schema, so one Spark job handles any
number of files and layouts.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.frames import posexplode_non_empty
from ordertide.functions.csv_fields import field_at, is_number, number_or_null
from ordertide.operators.cleaning import parse_dates
from ordertide.operators.roles import ROLE_RULES, role_position
from ordertide.sources.uploads import records, filter_valid_headers

# Business column roles, grouped by data type.
_DATE_ROLES = ("order_date", "ship_date")
_TEXT_ROLES = ("product", "region")
_AMOUNT_ROLES = ("sales", "quantity", "profit")


def header_fields(uploads: DataFrame) -> DataFrame:
    """Return each header field with its normalised name, flagging empty and duplicate names."""
    fields = filter_valid_headers(uploads).select(
        "file_id",
        "raw_names",
        "names",
        posexplode_non_empty("names", "position", "column_name"),
    )
    name = F.col("column_name")
    name_count = F.size("names") - F.size(F.array_remove("names", name))
    return fields.select(
        "file_id",
        F.col("position").cast("long"),
        F.get("raw_names", "position").alias("raw_name"),
        name,
        F.when(name == "", "empty")
        .when(name_count > 1, "collision")
        .otherwise("ok")
        .alias("status"),
    )


def column_types(uploads: DataFrame) -> DataFrame:
    """Infer each column's type from all accepted records, and count its values and nulls.

    Integer columns with nulls are inferred as double, since an imputed median can be fractional.
    The header row is kept but not counted, so files with no data rows appear without a join.
    """
    is_valid_record = F.col("reason").isNull() & (F.col("record_no") > 0)
    cells = records(uploads, "names", keep_header=True).select(
        "file_id",
        "fields",
        is_valid_record.alias("counted"),
        posexplode_non_empty("names", "position", "column_name"),
    )
    value = F.col("value")
    column_stats = (
        cells.withColumn("value", F.when(F.col("counted"), field_at("position")))
        .groupBy("file_id", "position", "column_name")
        .agg(
            F.count_if("counted").alias("record_count"),
            F.count(value).alias("value_count"),
            F.count_if(~is_number(value)).alias("word_count"),
            F.count_if(value.contains(".")).alias("fraction_count"),
        )
        .withColumn("null_count", F.col("record_count") - F.col("value_count"))
    )
    inferred_type = (
        F.when(F.expr("record_count = 0 OR word_count > 0"), "string")
        .when(F.expr("null_count > 0 OR fraction_count > 0"), "double")
        .otherwise("bigint")
    )
    return column_stats.select(
        "file_id",
        F.col("position").cast("long"),
        "column_name",
        inferred_type.alias("inferred_type"),
        "value_count",
        "null_count",
    )


def column_roles(uploads: DataFrame) -> DataFrame:
    """Return the leftmost matching header field per file and role, or null if none matches."""
    matches = [
        F.struct(
            F.lit(role).alias("role"), role_position("names", role).alias("position")
        )
        for role in ROLE_RULES
    ]
    roles = filter_valid_headers(uploads).select(
        "file_id", "names", F.inline(F.array(*matches))
    )
    name = F.get("names", F.col("position").cast("int"))
    return roles.select("file_id", "role", "position", name.alias("column_name"))


def extract_business_rows(uploads: DataFrame) -> DataFrame:
    """Extract the seven business columns from each record, using its file's header to locate them.

    Rejected records have a ``reason`` and keep their ``line_text``; both are null otherwise.
    """
    positions = {role: role_position("names", role).cast("int") for role in ROLE_RULES}
    parsed = records(uploads.withColumns(positions), *positions)
    fields = parsed.withColumns({role: field_at(role) for role in positions})
    return parse_dates(fields, _DATE_ROLES).select(
        "file_id",
        "record_no",
        *_DATE_ROLES,
        *_TEXT_ROLES,
        *[number_or_null(F.col(role)).alias(role) for role in _AMOUNT_ROLES],
        "reason",
        F.when(F.col("reason").isNotNull(), F.col("line_text")).alias("line_text"),
    )
