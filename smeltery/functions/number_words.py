"""Parse integers written as English words."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    expr,
    find_in_set,
    lit,
    regexp_replace,
    split,
    struct,
    when,
)

from smeltery.functions.text import ascii_folded

# English words for 0-19, the tens from 20, and powers of 1,000, each in ascending order.
SMALL_NUMBERS = (
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen "
    "seventeen eighteen nineteen"
).split()
TENS = "twenty thirty forty fifty sixty seventy eighty ninety".split()
SCALES = "thousand million billion".split()


def parse_number_words(text: Column | str) -> Column:
    """Parse numbers like ``'Twenty-one'`` or ``'two hundred and five'``; null if invalid, like ``'two three'``."""
    normalized = regexp_replace(ascii_folded(text), "[ -]+", " ")

    def accumulate(acc: Column, word: Column) -> Column:
        small, tens, scale = (
            find_in_set(word, lit(",".join(words)))
            for words in (SMALL_NUMBERS, TENS, SCALES)
        )
        group_sum = acc["group"] + when(tens > 0, 10 * tens + 10).when(
            small > 0, small - 1
        ).otherwise(0)
        group = (
            when(word == "hundred", 100 * acc["group"])
            .when(scale > 0, 0)
            .otherwise(group_sum)
        )
        scaled_group = when(
            scale > 0, acc["group"] * F.pow(1000, scale).cast("long")
        ).otherwise(0)
        return struct(
            (acc["total"] + scaled_group).alias("total"), group.alias("group")
        )

    initial = expr("struct(0L AS total, 0L AS group)")
    value = aggregate(
        split(normalized, " "),
        initial,
        accumulate,
        lambda acc: acc["total"] + acc["group"],
    )
    return when(normalized.rlike(_build_number_pattern()), value)


def _build_number_pattern() -> str:
    ones = "|".join(SMALL_NUMBERS[1:10])
    number = f"(?:{'|'.join(SMALL_NUMBERS[1:])}|(?:{'|'.join(TENS)})(?: (?:{ones}))?)"
    number = group = f"(?:{number} hundred(?: (?:and )?{number})?|{number})"
    for scale in SCALES:
        number = f"(?:{group} {scale}(?: (?:and )?{number})?|{number})"
    return rf"\A(?:zero|{number})\z"
