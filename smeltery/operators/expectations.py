"""Named row-level data quality rules that warn, drop rows or fail a job."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from fractions import Fraction
from typing import Literal

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    array,
    concat_ws,
    count,
    count_if,
    expr,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from smeltery.sources.table import Table
from smeltery.sources.versions import Version

log = logging.getLogger(__name__)

MAX_DROP_RATE = Fraction(1, 5)


class ExpectationError(ValueError):
    """Raised when rows violate a rule whose action is ``fail``."""


@dataclass(frozen=True)
class Rule:
    """A SQL condition that rows should satisfy. As with a CHECK constraint, a null result is not a violation."""

    name: str
    condition: str
    action: Literal["warn", "drop", "fail"] = "warn"

    def __post_init__(self) -> None:
        if self.action not in ("warn", "drop", "fail"):
            raise ValueError(f"rule {self.name} has the unknown action {self.action!r}")

    @property
    def broken(self) -> Column:
        """Whether a row violates the rule; never null."""
        return expr(f"({self.condition}) IS FALSE")


def evaluate_rules(
    df: DataFrame, rules: Sequence[Rule], max_drop_rate: Fraction = Fraction(1)
) -> DataFrame:
    """Evaluate all rules in a single pass, returning one row per rule with its violations and ``decision``.

    A drop rule is downgraded to a warning if its violation rate exceeds ``max_drop_rate``. Such a rate suggests a
    broken column rather than individual bad rows, and dropping could empty the table.
    """
    row_count = count("*")

    def build_rule_result(rule: Rule) -> Column:
        violations = count_if(rule.broken)
        decision = lit(rule.action)
        if rule.action == "drop":
            within_threshold = (
                violations * max_drop_rate.denominator
                <= row_count * max_drop_rate.numerator
            )
            decision = when(within_threshold, "drop").otherwise("warn")
        return struct(
            lit(rule.name).alias("rule_name"),
            row_count.alias("checked_rows"),
            count_if(expr(rule.condition).isNull()).alias("null_rows"),
            violations.alias("violations"),
            (violations / greatest(row_count, lit(1))).alias("violation_rate"),
            decision.alias("decision"),
        )

    results = df.agg(array(*map(build_rule_result, rules)).alias("verdicts")).select(
        inline("verdicts")
    )
    return results.withColumn(
        "rows_kept", expr("checked_rows - IF(decision = 'drop', violations, 0)")
    )


def resolve_rule_actions(
    rules: Sequence[Rule], df: DataFrame, max_drop_rate: Fraction
) -> list[Rule]:
    """Return the rules with each action replaced by the decision from :func:`evaluate_rules` on ``df``."""
    decisions = dict(
        evaluate_rules(df, rules, max_drop_rate)
        .select("rule_name", "decision")
        .collect()
    )
    return [replace(rule, action=decisions[rule.name]) for rule in rules]


def filter_valid_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Remove rows that violate a drop rule and add ``warnings``, a comma-separated list of violated warn rules."""
    for rule in rules:
        if rule.action == "drop":
            df = df.filter(~rule.broken)
    warnings = (when(rule.broken, rule.name) for rule in rules if rule.action == "warn")
    return df.withColumn("warnings", concat_ws(",", *warnings))


def write_with_expectations(
    table: Table,
    df: DataFrame,
    rules: Sequence[Rule],
    columns: Sequence[str] = ("*",),
    max_drop_rate: Fraction = MAX_DROP_RATE,
) -> Version:
    """Overwrite a table with the given columns from :func:`filter_valid_rows`, and log each rule's violations.

    Violations are counted over all input rows during the write, and the counts are stored with the version.
    If a drop rule's violation rate exceeds ``max_drop_rate``, the write is discarded before commit
    and retried with the rule downgraded to a warning. Violating a fail rule raises :class:`ExpectationError`,
    leaving the table unchanged and no files behind.
    """
    observation = Observation()
    metrics = (count_if(rule.broken).alias(rule.name) for rule in rules)
    observed_df = df.observe(observation, count("*").alias("all rows"), *metrics)
    base = table.latest()

    def write_draft(input_df: DataFrame, effective_rules: Sequence[Rule]) -> Version:
        # Do not shuffle after observe(), or a retried task would be counted twice.
        valid_df = filter_valid_rows(input_df, effective_rules).select(*columns)
        return table.draft(
            base, "REPLACE", valid_df, replaces=base.folders, arranged=True
        )

    draft = write_draft(observed_df, rules)
    violations = observation.get
    row_count = violations.pop("all rows")
    if failed := [
        rule.name for rule in rules if rule.action == "fail" and violations[rule.name]
    ]:
        table.discard(draft.folders)
        raise ExpectationError(
            f"{table.name}: rows break the rules {', '.join(failed)}"
        )
    if downgraded := [
        rule
        for rule in rules
        if rule.action == "drop" and violations[rule.name] > max_drop_rate * row_count
    ]:
        table.discard(draft.folders)
        draft = write_draft(
            df,
            [
                replace(rule, action="warn") if rule in downgraded else rule
                for rule in rules
            ],
        )
    for rule in rules:
        level = logging.WARNING if violations[rule.name] else logging.INFO
        outcome = (
            f"too many of {row_count} rows to drop"
            if rule in downgraded
            else rule.action
        )
        log.log(
            level,
            "%s: %d rows break %s (%s)",
            table.name,
            violations[rule.name],
            rule.name,
            outcome,
        )
    return table.commit(replace(draft, counts=draft.counts | violations))
