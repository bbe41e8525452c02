"""Clean and harmonize uploads with any number of unknown layouts into one order lines table.

A layout is a normalized header. Deduplication, type inference, role detection and medians are all
scoped to a layout, because amounts from different partners are not comparable. Layouts are used
as grouping keys instead of being looped over, so the number of Spark jobs does not grow with them.
"""

from dataclasses import asdict, dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.frames import posexplode_non_empty
from ordertide.functions.csv_fields import is_number, number_or_null, padded_fields
from ordertide.functions.dates import parse_timestamp
from ordertide.functions.notations import STRICT_FORMATS
from ordertide.functions.numbers import zero_if_null
from ordertide.functions.text import strip_whitespace, tidied
from ordertide.operators.cleaning import (
    COPIES,
    FIRST_SEEN,
    deduplicate_with_counts,
    parse_dates,
)
from ordertide.operators.features import STANDARD_ROLES
from ordertide.operators.medians import group_medians
from ordertide.operators.roles import (
    DATE,
    DESCRIPTIVE_PATTERNS,
    IDENTIFIER_NAME_PATTERN,
    NUMBER,
    ROLE_RULES,
    TEXT,
    Roles,
    first_matching_position,
)
from ordertide.operators.skew import HotKeys
from ordertide.sources.scratch import Scratch, checkpoint_frame
from ordertide.sources.uploads import REJECTION_COLUMNS, records, filter_valid_headers

# Columns included in every harmonized line in addition to the standard columns.
PASSTHROUGH_COLUMNS = ("file_id", "record_no", "layout_id", "extras")

MAX_PLAN_BYTES = 64 << 20

_ROLE_COLUMNS = asdict(STANDARD_ROLES)
_COLUMN_KINDS = {
    column: ROLE_RULES[role][1][0] for role, column in _ROLE_COLUMNS.items()
}
_STANDARD_COLUMNS = (*_ROLE_COLUMNS.values(), *DESCRIPTIVE_PATTERNS)


@dataclass(frozen=True)
class HarmonizationResult:
    """Cleaned ``lines`` in the standard schema, their ``roles``, and a column ``catalogue``.

    A standard column is included if any layout has it, and is null for the other layouts.
    Each line's unmapped fields are stored in ``extras`` as a JSON object. ``rejected`` holds the
    records that could not be parsed.
    """

    lines: DataFrame
    roles: Roles
    catalogue: DataFrame
    rejected: DataFrame


def harmonize(uploads: DataFrame, scratch: Scratch) -> HarmonizationResult:
    """Deduplicate each layout's records, map them to the standard schema and impute nulls.

    Only missing values are imputed. A record with a non-numeric sales, quantity or profit value
    is rejected as ``bad_number``; its duplicates are still included in the duplicate count.
    """
    uploads = uploads.withColumn("layout_id", F.xxhash64(F.array_join("names", ",")))
    staged = scratch.stage(_distinct_records(uploads))
    deduplicated = staged.filter("rejection IS NULL").drop("rejection")
    mappings = checkpoint_frame(
        _build_layout_mappings(_profile_layout_columns(uploads, deduplicated, scratch))
    )
    layout_counts = mappings.agg(
        *[F.count(_column_position(name)) for name in _STANDARD_COLUMNS]
    ).first()
    mapped_columns = [
        name for name, count in zip(_STANDARD_COLUMNS, layout_counts) if count
    ]

    joined = _join_layout_mappings(deduplicated, mappings)
    is_valid = _has_valid_numbers()
    standardized = joined.filter(is_valid).select(
        FIRST_SEEN,
        F.col(FIRST_SEEN)["file_id"].alias("file_id"),
        F.col(FIRST_SEEN)["record_no"].alias("record_no"),
        "layout_id",
        *[_standard_value(name).alias(name) for name in mapped_columns],
        _extra_fields().alias("extras"),
        (_column_position("order_date") + _column_position("ship_date"))
        .isNotNull()
        .alias("has_both_dates"),
    )
    lines = parse_dates(
        standardized,
        [name for name in mapped_columns if _COLUMN_KINDS.get(name) == DATE],
    )
    roles = Roles(
        **{role: name for role, name in _ROLE_COLUMNS.items() if name in mapped_columns}
    )
    invalid_records = joined.filter(~is_valid).select(
        f"`{FIRST_SEEN}`.*", F.lit("bad_number"), "line_text"
    )
    rejected = (
        staged.filter("rejection IS NOT NULL")
        .select("rejection.*")
        .union(invalid_records)
    )
    return HarmonizationResult(
        scratch.stage(lines), roles, _build_column_catalogue(mappings), rejected
    )


def null_undated_late_flags(enriched: DataFrame) -> DataFrame:
    """Set the late flag to null for layouts missing either date column, as lateness is unknown."""
    if "is_late_delivery" in enriched.columns:
        late_flag = F.when(F.col("has_both_dates"), F.col("is_late_delivery"))
        enriched = enriched.withColumn("is_late_delivery", late_flag)
    return enriched.drop("has_both_dates")


def _distinct_records(uploads: DataFrame) -> DataFrame:
    """Pad records to their header's width and deduplicate them within each layout.

    Malformed records are retained with a ``rejection`` struct so the text is parsed only once.
    """
    rejection = F.when(F.col("reason").isNotNull(), F.struct(*REJECTION_COLUMNS))
    # Avoid shuffling the raw line text when it can be rebuilt exactly from the fields.
    rebuilt_text = F.array_join("fields", ",", "")
    deduplicated = deduplicate_with_counts(
        records(uploads, "layout_id")
        .withColumn("fields", padded_fields("width"))
        .select(
            "layout_id",
            "fields",
            rejection.alias("rejection"),
            F.struct(
                "file_id",
                "record_no",
                F.nullif("line_text", rebuilt_text).alias("text"),
            ).alias(FIRST_SEEN),
        )
    )
    first_seen = F.col(FIRST_SEEN)
    return deduplicated.withColumns(
        {
            "line_text": F.coalesce(first_seen["text"], rebuilt_text),
            FIRST_SEEN: first_seen.dropFields("text"),
        }
    )


def _profile_layout_columns(
    uploads: DataFrame, deduplicated: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return the unique name, majority type, counts and median of each column in each layout."""
    keys = ["layout_id", "position"]
    field = F.col("field")
    cells = deduplicated.select(
        "layout_id", COPIES, F.posexplode("fields").alias("position", "field")
    )
    majority_threshold = F.count(field) / 2
    inferred_kind = (
        F.when(F.count_if(is_number(field)) > majority_threshold, NUMBER)
        .when(
            F.count_if(strip_whitespace(field).rlike(STRICT_FORMATS.date))
            > majority_threshold,
            DATE,
        )
        .otherwise(TEXT)
    )
    profile = cells.groupBy(keys).agg(
        inferred_kind.alias("kind"),
        F.count("*").alias("clean_rows"),
        F.sum(F.col(COPIES) - 1).alias("duplicates_removed"),
        F.count_if(field.isNull()).alias("null_count"),
    )
    numeric_values = scratch.stage(
        cells.filter(is_number(field)).selectExpr(*keys, "double(field) number")
    )
    medians = group_medians(
        numeric_values, "number", HotKeys.find(numeric_values, keys)
    )
    column_profiles = profile.join(_unique_names(uploads), keys).join(
        medians, keys, "left"
    )
    is_measure = (F.col("kind") == NUMBER) & ~F.col("name").rlike(
        IDENTIFIER_NAME_PATTERN
    )
    return column_profiles.withColumn(
        "median", F.when(is_measure & F.col("is_named"), F.col("median"))
    )


def _unique_names(uploads: DataFrame) -> DataFrame:
    """Return each layout's column names, appending ``#position`` to empty and duplicate names."""
    layouts = filter_valid_headers(uploads).select("layout_id", "names").distinct()
    columns = layouts.select("*", posexplode_non_empty("names", "position", "name"))
    name = F.col("name")
    is_first = F.array_position("names", name) == F.col("position") + 1
    unique_name = F.when((name != "") & is_first, name).otherwise(
        F.concat_ws("#", name, "position")
    )
    return columns.select(
        "layout_id",
        "position",
        (name != "").alias("is_named"),
        unique_name.alias("name"),
    )


def _build_layout_mappings(column_profiles: DataFrame) -> DataFrame:
    """Build one schema mapping row per layout.

    ``columns`` holds the column profiles, ``places`` the positions of the standard columns, and
    ``others`` the unmapped columns.
    """
    profile_struct = F.struct(
        "position",
        "name",
        "kind",
        "median",
        "clean_rows",
        "duplicates_removed",
        "null_count",
    )
    mappings = column_profiles.groupBy("layout_id").agg(
        F.sort_array(F.collect_list(profile_struct)).alias("columns")
    )
    rules = {name: ROLE_RULES[role] for role, name in _ROLE_COLUMNS.items()}
    rules |= {name: (pattern, [TEXT]) for name, pattern in DESCRIPTIVE_PATTERNS.items()}
    positions = [
        first_matching_position("columns", *rule).alias(name)
        for name, rule in rules.items()
    ]
    mapped_positions = F.array_compact(
        F.array(*map(_column_position, _STANDARD_COLUMNS))
    )
    unmapped_columns = F.filter(
        "columns",
        lambda column: ~F.array_contains(mapped_positions, column["position"]),
    )
    return mappings.withColumn("places", F.struct(*positions)).withColumn(
        "others", unmapped_columns
    )


def _join_layout_mappings(deduplicated: DataFrame, mappings: DataFrame) -> DataFrame:
    """Join records to their layout mappings, broadcasting small mappings and salting otherwise."""
    if (
        mappings.select(zero_if_null(F.sum(F.length(F.to_json("columns"))))).first()[0]
        <= MAX_PLAN_BYTES
    ):
        return deduplicated.join(F.broadcast(mappings), "layout_id")
    return HotKeys.find(deduplicated, ["layout_id"]).join(
        deduplicated, mappings, spread_by=[FIRST_SEEN]
    )


def _column_position(name: str) -> Column:
    """Return a standard column's position in the row's layout, or null if it is absent."""
    return F.col(f"places.{name}")


def _has_valid_numbers() -> Column:
    """Check that each numeric standard column is a valid number, null or not in the layout."""
    fields = [
        F.get("fields", _column_position(name))
        for name, kind in _COLUMN_KINDS.items()
        if kind == NUMBER
    ]
    return reduce(and_, [F.coalesce(is_number(field), F.lit(True)) for field in fields])


def _standard_value(name: str) -> Column:
    """Return the cleaned value of a standard column. Dates are returned as unparsed text."""
    position = _column_position(name)
    field = F.get("fields", position)
    if _COLUMN_KINDS.get(name) == DATE:
        return field
    if _COLUMN_KINDS.get(name) == NUMBER:
        return F.coalesce(number_or_null(field), F.get("columns", position)["median"])
    return F.when(position.isNotNull(), tidied(field))


def _extra_fields() -> Column:
    """Clean the unmapped fields and serialize them as a JSON object keyed by column name."""

    def to_map_entry(column: Column) -> Column:
        field = F.get("fields", column["position"])
        value = (
            F.when(
                column["kind"] == DATE,
                parse_timestamp(strip_whitespace(field)).cast("string"),
            )
            .when(
                column["kind"] == NUMBER,
                F.coalesce(field, column["median"].cast("string")),
            )
            .otherwise(tidied(field))
        )
        return F.struct(column["name"], value)

    return F.to_json(F.map_from_entries(F.transform("others", to_map_entry)))


def _build_column_catalogue(mappings: DataFrame) -> DataFrame:
    """Return the profile and assigned roles of every column in every layout."""
    position = F.col("position")
    roles = [
        F.when(_column_position(name) == position, role)
        for role, name in _ROLE_COLUMNS.items()
    ]
    columns = mappings.select("layout_id", F.inline("columns"), "places")
    return columns.withColumn("roles", F.concat_ws(",", *roles)).drop("places")
