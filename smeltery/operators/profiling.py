"""The first step of string profiling: distinct value counts for many columns in a single scan."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from smeltery.session import small_frame


def value_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``row_count`` per ``table_name``, ``column_name`` and ``value`` for all string columns.

    Every column gets a row for null, even if its count is 0, so empty tables still appear in the result.
    """
    string_columns = {
        name: [column for column, dtype in df.dtypes if dtype == "string"]
        for name, df in tables.items()
    }
    spark = next(iter(tables.values())).sparkSession
    placeholder_rows = [
        (name, 0, column, None)
        for name, columns in string_columns.items()
        for column in columns
    ]
    unpivoted_df = small_frame(
        spark,
        placeholder_rows,
        "table_name string, row_count int, column_name string, value string",
    ).coalesce(1)
    for name, df in tables.items():
        id_columns = [lit(name).alias("table_name"), lit(1).alias("row_count")]
        unpivoted_df = unpivoted_df.unionByName(
            df.unpivot(id_columns, string_columns[name], "column_name", "value")
        )
    return unpivoted_df.groupBy("table_name", "column_name", "value").agg(
        F.sum("row_count").alias("row_count")
    )
