"""Extract fields from JSON objects without the type coercion of Spark's permissive JSON parser."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    schema_of_variant,
    transform,
    when,
    xxhash64,
)

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


def parse_json_object(text: Column | str, field_names: Sequence[str]) -> Column:
    """Parse the given top-level fields into a struct of variants; null unless the text is a single JSON object.

    Spark stops parsing after the first value, so it accepts ``{} junk``. To detect trailing content, the
    text is wrapped in an array and followed by a sentinel holding its hash, which must parse as the next
    element. Variants cannot hold duplicate keys, so a duplicate key inside a requested field also yields null.
    """
    sentinel = xxhash64(text).cast("string")
    envelope = concat(lit('{"items":['), text, lit(',{"_seal":'), sentinel, lit("}]}"))
    fields = ", ".join(f"`{name}` variant" for name in field_names)
    parsed = from_json(
        envelope,
        f"items array<struct<{fields}, _seal string>>, broken string",
        STRICT_JSON_OPTIONS,
    )

    def extract_payload(record: Column) -> Column:
        is_valid = record["broken"].isNull() & (
            get(record["items"], 1)["_seal"] == sentinel
        )
        return when(is_valid, get(record["items"], 0))

    # Binding the result to a lambda argument parses the text once instead of once per use.
    return transform(array(parsed), extract_payload)[0]


def json_string(variant: Column) -> Column:
    """Return the variant's value if it is a JSON string, otherwise null."""
    return when(schema_of_variant(variant) == "STRING", variant.cast("string"))


def json_integer(variant: Column) -> Column:
    """Return the variant's value if it is a bigint with no decimal point or exponent, otherwise null."""
    return when(schema_of_variant(variant) == "BIGINT", variant.try_cast("bigint"))
