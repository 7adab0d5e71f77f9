"""Date parsing for file names and headers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_LENGTH = len("yyyy-MM-dd")
_SUFFIX_LENGTH = len("_01.dem")


def parse_strict_date(text: Column | str) -> Column:
    """Parse a ``yyyy-MM-dd`` date, returning null for other formats and invalid dates."""
    return F.regexp_substr(text, F.lit(r"^(?!0000)\d{4}-\d\d-\d\d\z")).try_cast("date")


def date_text(file_name: Column | str) -> Column:
    """The part of a name such as ``cup_2024-05-19_01.dem`` where the date belongs, whatever it holds."""
    return F.right(
        F.left(file_name, F.length(file_name) - _SUFFIX_LENGTH), F.lit(_DATE_LENGTH)
    )


def match_date(file_name: Column | str) -> Column:
    """Parse the match date from a recording's file name, returning null if it is missing or invalid."""
    return parse_strict_date(date_text(file_name))
