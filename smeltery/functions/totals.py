"""Aggregates that return 0 instead of null. Money is stored as decimal, so sums never depend on row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

MONEY_TYPE = "decimal(38,2)"


def money_or_zero(value: Column | str) -> Column:
    """Cast a value to ``MONEY_TYPE``, replacing null with 0."""
    return coalesce(value, lit(0)).cast(MONEY_TYPE)


def sum_money(value: Column | str) -> Column:
    """Sum monetary amounts exactly, returning 0 instead of null."""
    return money_or_zero(F.sum(value))


def sum_counts(value: Column | str) -> Column:
    """Sum counts, returning 0 instead of null."""
    return coalesce(F.sum(value), lit(0))
