"""Date and number formats accepted during a load."""

from dataclasses import dataclass


@dataclass(frozen=True)
class FormatPatterns:
    """Regexes that a field must match to be parsed as a date or as each numeric type."""

    name: str
    date: str
    double: str
    bigint: str = r"\A-?\d{1,18}\z"


# Month-first dates (optional H:mm), ISO dates (optional HH:mm:ss) and plain decimal numbers.
STRICT_FORMATS = FormatPatterns(
    "strict",
    date=r"\A(?:\d\d?/\d\d?/\d{4}(?: \d\d?:\d\d)?|\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d)?)\z",
    double=r"\A-?\d{1,18}(?:\.\d+)?\z",
)

_TIME_PATTERN = r"\d\d?:\d\d(?::\d\d(?:\.\d{1,6})?)?"

# Adds optional seconds and fractions to both date formats, and numbers like +2, 1e-3, .5 or 5.
LENIENT_FORMATS = FormatPatterns(
    "everyday",
    date=rf"\A(?:\d\d?/\d\d?/\d{{4}}(?: {_TIME_PATTERN})?|\d{{4}}-\d\d-\d\d(?:[ T]{_TIME_PATTERN})?)\z",
    double=r"\A[+-]?(?:\d{1,18}(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?\z",
)
