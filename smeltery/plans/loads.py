"""Helpers for splitting a table into incremental loads by delivery date."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

# Default exclusive end date for jobs that start with a backfill. The next load starts on this date.
BACKFILL_END = date(2026, 1, 1)


def last_day(df: DataFrame, date_col: str = "landing_date") -> date | None:
    """Return the latest date in ``date_col``, or None if the DataFrame is empty."""
    return df.agg(F.max(date_col)).first()[0]


def split_off_last_day(
    df: DataFrame, date_col: str = "landing_date"
) -> tuple[DataFrame, DataFrame]:
    """Return the rows before the latest date and the rows on it. Both filters are pushed down to the scan."""
    latest_date = lit(last_day(df, date_col))
    return df.filter(col(date_col) < latest_date), df.filter(
        col(date_col) == latest_date
    )


def split_into_loads(
    df: DataFrame, end_dates: Sequence[date], date_col: str = "landing_date"
) -> list[DataFrame]:
    """Return one load per end date (inclusive, in ascending order), plus a final load with the remaining rows."""
    loads = []
    for end_date in end_dates:
        loads.append(df.filter(col(date_col) <= end_date))
        df = df.filter(col(date_col) > end_date)
    return [*loads, df]
