"""Normalize codes and free text. "Spaces" always means U+0020, never tabs or line breaks."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import lower, regexp_replace, translate, trim


def folded(text: Column | str) -> Column:
    """Trim spaces and convert to lowercase: ``' Web '`` becomes ``'web'``."""
    return lower(trim(text))


def ascii_folded(text: Column | str) -> Column:
    """Like :func:`folded`, but lowercase only ASCII letters."""
    return translate(trim(text), ascii_uppercase, ascii_lowercase)


def alphanumeric_code(text: Column | str) -> Column:
    """Keep only ASCII letters and digits, and convert to lowercase: ``'AB-12*'`` becomes ``'ab12'``."""
    return lower(regexp_replace(text, "[^A-Za-z0-9]", ""))


def digits(text: Column | str) -> Column:
    """Keep only ASCII digits."""
    return regexp_replace(text, "[^0-9]", "")


def shape(text: Column | str) -> Column:
    """Return a value's format pattern, replacing each run of letters with ``a`` and each run of digits with ``9``."""
    return regexp_replace(regexp_replace(text, "[A-Za-z]+", "a"), "[0-9]+", "9")
