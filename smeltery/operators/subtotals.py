"""Aggregation over several named grouping sets in a single pass."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, count, grouping_id, when


def subtotals(
    df: DataFrame, levels: Mapping[str, Sequence[str]], *aggregates: Column
) -> DataFrame:
    """Return one aggregated row per level and non-empty group.

    Columns outside a level's grouping set are null. Use ``level_name`` to distinguish these from nulls in the data.
    """
    group_columns = list(
        dict.fromkeys(column for level in levels.values() for column in level)
    )

    def get_grouping_id(level: Sequence[str]) -> int:
        return sum(
            2**bit
            for bit, column in enumerate(reversed(group_columns))
            if column not in level
        )

    level_name = coalesce(
        *(
            when(grouping_id() == get_grouping_id(level), name)
            for name, level in levels.items()
        )
    )
    grouped = df.groupingSets(list(levels.values()), *group_columns)
    totals_df = grouped.agg(
        *aggregates, level_name.alias("level_name"), count("*").alias("_rows")
    )
    return totals_df.filter("_rows > 0").select("level_name", *totals_df.columns[:-2])
