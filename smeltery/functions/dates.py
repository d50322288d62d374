"""Strict date parsers that return null unless the input is a valid date in the expected format."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_replace, rlike, trim, when

YEAR_FIRST_PATTERN = r"^ *(?!0000)\d{4}-\d\d-\d\d *\z"
DAY_FIRST_PATTERN = r"^ *(\d\d)-(\d\d)-(?!0000)(\d{4}) *\z"


def iso_date(text: Column | str) -> Column:
    """Parse a ``yyyy-MM-dd`` date, ignoring leading and trailing spaces."""
    return when(rlike(text, lit(YEAR_FIRST_PATTERN)), trim(text).try_cast("date"))


def day_first_date(text: Column | str) -> Column:
    """Parse a ``dd-MM-yyyy`` date, ignoring leading and trailing spaces."""
    iso_text = regexp_replace(text, DAY_FIRST_PATTERN, "$3-$2-$1")
    return when(rlike(text, lit(DAY_FIRST_PATTERN)), iso_text.try_cast("date"))
