"""Lenient number parsers that return null for unparseable values instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, regexp_replace, replace, rlike, trim, when

INTEGER_PATTERN = r"^\s*[+-]?\d+\s*\z"
REAL_NUMBER_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*\z"


def whole_number(text: Column | str) -> Column:
    """Parse an optionally signed int. Values such as ``'Two'`` and ``'2.0'`` return null.

    The regex is checked first because each failed cast throws an exception in the JVM, which makes a
    non-numeric column four times slower to parse.
    """
    return when(rlike(text, lit(INTEGER_PATTERN)), trim(text).try_cast("int"))


def amount(text: Column | str) -> Column:
    """Parse a decimal(12,4), keeping only digits, decimal points and minus signs: ``'$1,049.50'`` becomes 1049.5.

    Stripping the other characters can change the value (``'1e2'`` becomes 12); the lossy number
    audit reports these cases.
    """
    return regexp_replace(text, "[^0-9.-]", "").try_cast("decimal(12,4)")


def percent_as_fraction(text: Column | str) -> Column:
    """Parse an :func:`amount` and divide it by 100: ``'15%'`` becomes 0.15. The percent sign is optional."""
    return (amount(text) * expr("0.01")).cast("decimal(12,6)")


def measure_without_unit(text: Column | str) -> Column:
    """Parse a double, keeping only digits and decimal points: ``'420g'`` becomes 420."""
    return regexp_replace(text, "[^0-9.]", "").try_cast("double")


def decimal_comma_number(text: Column | str) -> Column:
    """Parse a double with a comma or point as the decimal separator: ``'18,5'`` becomes 18.5."""
    normalized = replace(text, lit(","), lit("."))
    return when(normalized.rlike(REAL_NUMBER_PATTERN), normalized.try_cast("double"))
