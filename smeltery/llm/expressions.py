"""Native column expressions for tokenization and n-grams, for operators that avoid running Python on executors."""

import json
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    from_json,
    get,
    inline,
    lit,
    lower,
    nullif,
    regexp_extract,
    sequence,
    size,
    split,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StructType

WHITE_SPACE = " \t\n\x0b\x0c\r"
# All non-alphanumeric ASCII characters.
ASCII_SEPARATORS = "".join(char for char in map(chr, range(128)) if not char.isalnum())


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row instead of per element in higher-order functions."""
    return transform(array(value), lambda bound: func(bound))[0]


def listed(chars: str) -> str:
    """Escape characters for a regex character class. Java matches enumerated characters much faster than ranges."""
    return "".join(f"\\x{ord(char):02X}" for char in chars)


def words(text: Column, separators: str = WHITE_SPACE) -> Column:
    """Split text on separators into non-empty tokens. Null text yields an empty array."""
    return array_remove(split(coalesce(text, lit("")), f"[{listed(separators)}]+"), "")


def ngram_starts(items: Column, length: int) -> Column:
    """Return the 0-based start index of each n-gram of ``length`` items."""
    last_start = size(items) - length
    return when(last_start >= 0, sequence(lit(0), last_start)).otherwise(
        array().cast("array<int>")
    )


def ngrams(items: Column, length: int, combine: Callable[..., Column]) -> Column:
    """Apply ``combine`` to each n-gram of ``length`` items. ``items`` should come from :func:`bind`."""
    # Inside transform(), slice() would copy the whole array for every n-gram.
    return transform(
        ngram_starts(items, length),
        lambda start: combine(*(get(items, start + i) for i in range(length))),
    )


def literal_rows(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Build a small DataFrame of constants, such as model weights, embedded as a literal in the query plan."""
    schema = StructType.fromDDL(schema_ddl)
    rows_json = json.dumps([dict(zip(schema.names, row, strict=True)) for row in rows])
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(rows_json), ArrayType(schema)))
    )


def url_host(url: Column) -> Column:
    """Extract the lowercased host from a URL with or without a scheme. Return null if there is no host."""
    return nullif(
        lower(regexp_extract(url, r"^\s*(?:[^/?#]*//)?(?:[^/?#@]*@)?([^/?#:]*)", 1)),
        lit(""),
    )
