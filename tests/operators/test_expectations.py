from fractions import Fraction
from pathlib import Path

import pytest

from smeltery.operators.expectations import (
    ExpectationError,
    Rule,
    evaluate_rules,
    resolve_rule_actions,
    write_with_expectations,
)
from smeltery.sources.table import Table
from tests.comparison import tuples

RULES = [
    Rule("positive", "size > 0", "drop"),
    Rule("even", "size % 2 = 0"),
    Rule("small", "size < 5"),
]


@pytest.fixture
def sizes(frame):
    return frame([(-1,), (2,), (3,), (7,), (None,)], "size int")


def test_applies_drop_and_warn_rules_and_lets_nulls_pass(table, sizes, caplog):
    version = write_with_expectations(table, sizes, RULES)
    assert tuples(table.read()) == [(None, ""), (2, ""), (3, "even"), (7, "even,small")]
    assert version.counts == {"written": 4, "positive": 1, "even": 3, "small": 1}
    assert "3 rows break even" in caplog.text


@pytest.mark.parametrize("cluster_by", [[], ["size"]])
def test_fail_rule_aborts_write_even_for_dropped_row(
    spark, tmp_path, sizes, cluster_by
):
    table = Table(spark, str(tmp_path / "things"), cluster_by)
    rules = [Rule("huge", "size <=> 100", "drop"), Rule("signed", "size >= 0", "fail")]
    with pytest.raises(ExpectationError, match="signed"):
        write_with_expectations(table, sizes, rules)
    assert not table.latest().exists


def test_aborted_write_leaves_no_data_files(table, sizes):
    with pytest.raises(ExpectationError):
        write_with_expectations(
            table, sizes, [Rule("known", "size IS NOT NULL", "fail")]
        )
    assert not list(Path(table.path).rglob("*.parquet"))


def test_evaluate_rules_counts_nulls_separately_from_violations(sizes):
    assert tuples(evaluate_rules(sizes, RULES[:1])) == [
        ("positive", 5, 1, 1, 0.2, "drop", 4)
    ]


@pytest.mark.parametrize(
    ("max_drop_rate", "action"), [(Fraction(1, 5), "drop"), (Fraction(1, 6), "warn")]
)
def test_drop_rule_is_downgraded_to_warn_above_max_drop_rate(
    sizes, max_drop_rate, action
):
    assert [
        rule.action for rule in resolve_rule_actions(RULES, sizes, max_drop_rate)
    ] == [action, "warn", "warn"]


def test_write_downgrades_rule_violated_by_all_rows_but_applies_other_drop_rules(
    table, sizes, caplog
):
    version = write_with_expectations(
        table, sizes, [Rule("huge", "size <=> 100", "drop"), RULES[0]]
    )
    assert tuples(table.read()) == [
        (None, "huge"),
        (2, "huge"),
        (3, "huge"),
        (7, "huge"),
    ]
    assert "5 rows break huge (too many of 5 rows to drop)" in caplog.text
    assert version.number == 0 and len(list(Path(table.path, "data").iterdir())) == 1


def test_rejects_unknown_action():
    with pytest.raises(ValueError, match="unknown action"):
        Rule("positive", "size > 0", "ignore")
