"""Free-text cleaning and column name normalisation."""

import re
import string
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordertide.errors import SchemaError

# The code points with the Unicode White_Space property, as inclusive ranges.
_WHITE_SPACE_RANGES = [
    (0x0009, 0x000D),
    (0x0020, 0x0020),
    (0x0085, 0x0085),
    (0x00A0, 0x00A0),
    (0x1680, 0x1680),
    (0x2000, 0x200A),
    (0x2028, 0x2029),
    (0x202F, 0x202F),
    (0x205F, 0x205F),
    (0x3000, 0x3000),
]
WHITE_SPACE = "".join(
    chr(c) for first, last in _WHITE_SPACE_RANGES for c in range(first, last + 1)
)

# Placeholder for missing values in cleaned text.
UNKNOWN = "Unknown"

# Characters that a normalised column name may not contain.
INVALID_NAME_CHARS = "[^a-z0-9_]"


def strip_whitespace(text: Column) -> Column:
    """Trim leading and trailing whitespace, including tabs and non-breaking spaces.

    Trimming by a set of characters is slow, so text with visible ASCII at both ends skips it.
    """
    last_byte = F.substr(text.cast("binary"), F.lit(-1))
    is_trimmed = text.between("!", "~") & last_byte.between(b"!", b"~")
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(WHITE_SPACE)))


def tidied(text: Column) -> Column:
    """Trim text and replace null with ``Unknown``. Blank text becomes an empty string."""
    return F.coalesce(strip_whitespace(text), F.lit(UNKNOWN))


def normalized_name(header: Column) -> Column:
    """A header field as a column name: ``" Unit-Price (USD) "`` gives ``unitprice_usd``."""
    lowercased = F.translate(
        strip_whitespace(header),
        string.ascii_uppercase + " ",
        string.ascii_lowercase + "_",
    )
    return F.regexp_replace(lowercased, INVALID_NAME_CHARS, "")


def normalize_names(headers: Sequence[str]) -> list[str]:
    """Normalise headers like ``normalized_name``; raise if any result is empty or duplicated."""
    names = [
        re.sub(
            INVALID_NAME_CHARS, "", header.strip(WHITE_SPACE).lower().replace(" ", "_")
        )
        for header in headers
    ]
    name_counts = Counter(names)
    invalid = [
        header
        for header, name in zip(headers, names)
        if not name or name_counts[name] > 1
    ]
    if invalid:
        raise SchemaError(f"these headers vanish or collide when normalised: {invalid}")
    return names
