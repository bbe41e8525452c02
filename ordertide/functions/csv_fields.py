"""Column expressions that parse one line of the strict CSV dialect used by order exports.

Spark's CSV reader tolerates stray quotes and loosely formatted numbers. A load must reject such
lines with a reason, so lines are validated and split with built-in string functions instead.
The regexes use possessive quantifiers: linear time and no stack growth, however long a field is.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordertide.functions.notations import STRICT_FORMATS, FormatPatterns

# Field values that are treated as null.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "<NA>",
    "NULL",
    "null",
    "NaN",
    "nan",
    "None",
)

_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|[^",]*+)'


def decode_latin1(content: Column | str) -> Column:
    """Decode bytes as Latin-1, which accepts any byte sequence."""
    return F.decode(content, "ISO-8859-1")


def split_fields(line: Column) -> Column:
    """Split a line with no line feeds into unquoted fields; null if its quoting is malformed.

    A valid field has no double quotes, or is fully quoted with inner quotes doubled. Most lines
    have no quotes and use a plain split. In the others, delimiters are replaced with line feeds
    to distinguish them from commas inside fields.
    """
    newline_delimited = F.regexp_replace(
        F.concat(F.lit(","), line), rf',(?:"({_QUOTED_TEXT})"|([^,]*+))', "\n$1$2"
    )
    unquoted = F.replace(F.substr(newline_delimited, F.lit(2)), F.lit('""'), F.lit('"'))
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z"), F.split(unquoted, "\n")
    )


def null_if_marker(field: str) -> Column:
    """Return the SQL expression ``field``, or null if its value is in ``NULL_MARKERS``."""
    return F.expr(f"if({field} IN {NULL_MARKERS}, NULL, {field})")


def field_at(index: int | str) -> Column:
    """Return the element of ``fields`` at a 0-based index; null if missing or a null marker."""
    return null_if_marker(f"get(fields, {index})")


def padded_fields(width: str) -> Column:
    """Pad ``fields`` with nulls to ``width`` elements, and replace null markers with null."""
    padded = f"concat(fields, array_repeat(string(NULL), {width} - size(fields)))"
    return F.expr(
        f"transform({padded}, field -> if(field IN {NULL_MARKERS}, NULL, field))"
    )


def is_number(
    field: Column, number_type: str = "double", formats: FormatPatterns = STRICT_FORMATS
) -> Column:
    """Check whether ``field`` is a valid ``number_type`` value; null for null input."""
    matches_format = field.rlike(getattr(formats, number_type))
    # Scientific notation can overflow a double.
    is_finite = F.abs(field.try_cast("double")) < float("inf")
    return matches_format if formats == STRICT_FORMATS else matches_format & is_finite


def number_or_null(field: Column) -> Column:
    """Cast ``field`` to double if it is a plain decimal number, otherwise return null."""
    return F.when(is_number(field), field.try_cast("double"))
