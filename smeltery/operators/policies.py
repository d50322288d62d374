"""Row filters and column masks, applied when a table is read."""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from fnmatch import fnmatchcase
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import call_function, col, expr, lit

from smeltery.operators.merge import merge
from smeltery.session import small_frame
from smeltery.sources.table import Table
from smeltery.sources.versions import SchemaError

ColumnTags = Mapping[str, Mapping[str, str]]

# Name of the array column that exposes the reader's groups to an attached policy's SQL.
READER_GROUPS = "reader_groups"


@dataclass(frozen=True)
class NameSelector:
    """Selects a column by name in one table, or in all tables that match a ``*`` glob pattern."""

    table: str
    column: str

    def columns(self, table_name: str, tags: ColumnTags) -> list[str]:
        return [self.column] if fnmatchcase(table_name, self.table) else []


@dataclass(frozen=True)
class TagSelector:
    """Selects the columns of any table that have a tag, optionally with a specific value."""

    tag: str
    value: str | None = None

    def columns(self, table_name: str, tags: ColumnTags) -> list[str]:
        return [
            column
            for column, column_tags in tags.items()
            if self.tag in column_tags and self.value in (None, column_tags[self.tag])
        ]


def sql_function(name: str) -> Callable[[Column], Column]:
    """Wrap a SQL UDF defined with ``CREATE FUNCTION ... RETURN`` for use as a row filter or column mask."""
    return lambda column: call_function(name, column)


@dataclass(frozen=True)
class RowFilter:
    """Shows a row only if ``keep`` is true for each selected column. A null result hides the row."""

    on: NameSelector | TagSelector
    keep: Callable[[Column], Column]
    exempt_groups: frozenset[str] = frozenset()


@dataclass(frozen=True)
class ColumnMask:
    """Replaces the values of each selected column with the result of ``mask``."""

    on: NameSelector | TagSelector
    mask: Callable[[Column], Column]
    exempt_groups: frozenset[str] = frozenset()


@dataclass(frozen=True)
class Policies:
    """All active policies. A policy on a missing column fails the read instead of being skipped."""

    row_filters: Sequence[RowFilter] = field(default_factory=tuple)
    masks: Sequence[ColumnMask] = field(default_factory=tuple)

    def visible(
        self, table_name: str, groups: Collection[str], tags: ColumnTags | None = None
    ) -> Column:
        """Build the predicate that selects the rows visible to a member of ``groups``."""
        condition = lit(True)
        for policy in self.row_filters:
            if policy.exempt_groups.isdisjoint(groups):
                for column in policy.on.columns(table_name, tags or {}):
                    condition &= policy.keep(col(column))
        return condition

    def serve(
        self,
        df: DataFrame,
        table_name: str,
        groups: Collection[str],
        tags: ColumnTags | None = None,
    ) -> DataFrame:
        """Apply the row filters and column masks for a member of ``groups``.

        Filters evaluate unmasked values and are pushed down to the scan. Downstream operations see only
        masked values, so filtering or joining on a masked column does not leak data.
        """
        return self.masked(
            df.filter(self.visible(table_name, groups, tags)), table_name, groups, tags
        )

    def masked(
        self,
        df: DataFrame,
        table_name: str,
        groups: Collection[str],
        tags: ColumnTags | None = None,
    ) -> DataFrame:
        """Apply only the masking step of :meth:`serve`, for rows that are already filtered."""
        for policy in self.masks:
            if policy.exempt_groups.isdisjoint(groups):
                for column in policy.on.columns(table_name, tags or {}):
                    df = df.withColumn(column, policy.mask(df[column]))
        return df


def attach_policy(
    table: Table, column: str, policy_type: Literal["filter", "mask"], sql: str
) -> None:
    """Attach a SQL row filter or mask to a column, replacing any existing policy of the same type.

    The SQL can use the unmasked values of all columns, and test ``array_contains(reader_groups, 'admins')``.
    Policies are stored alongside the table, so they modify no data and also apply to its earlier versions.
    """
    df = table.read()
    if column not in df.columns:
        raise SchemaError(f"{table.name} has no column {column}")
    if policy_type not in ("filter", "mask"):
        raise ValueError(f"a policy is a filter or a mask, not a {policy_type!r}")
    policy = (column, policy_type, sql)
    # Spark analyzes the SQL here, so an invalid policy is rejected before it can break every read.
    _apply_sql_policies(df, [policy], groups=())
    policy_df = small_frame(
        table.spark, [policy], "column_name string, kind string, sql string"
    )
    merge(_get_policy_table(table), policy_df, ["column_name", "kind"])


def apply_attached_policies(
    df: DataFrame, table: Table, groups: Collection[str]
) -> DataFrame:
    """Apply the table's policies, as set by :func:`attach_policy`, for a member of ``groups``."""
    policy_table = _get_policy_table(table)
    return (
        _apply_sql_policies(df, policy_table.read().collect(), groups)
        if policy_table.latest().exists
        else df
    )


def _get_policy_table(table: Table) -> Table:
    return Table(table.spark, f"{table.path}/policies")


def _apply_sql_policies(
    df: DataFrame, policies: Sequence[Sequence[str]], groups: Collection[str]
) -> DataFrame:
    df = df.withColumn(READER_GROUPS, lit(sorted(groups)).cast("array<string>"))
    for _, policy_type, sql in policies:
        df = df.filter(sql) if policy_type == "filter" else df
    masks = {
        column: expr(sql)
        for column, policy_type, sql in policies
        if policy_type == "mask"
    }
    return df.withColumns(masks).drop(READER_GROUPS)
