import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit

from smeltery.operators.policies import (
    ColumnMask,
    NameSelector,
    Policies,
    RowFilter,
    TagSelector,
    sql_function,
)
from tests.comparison import tuples

OWNERS = frozenset({"owners"})
POLICIES = Policies(
    row_filters=[
        RowFilter(NameSelector("notes", "team"), lambda team: team != "legal", OWNERS),
        RowFilter(
            TagSelector("level", "secret"), lambda text: text != "merger", OWNERS
        ),
    ],
    masks=[ColumnMask(TagSelector("personal"), lambda _: lit("?"), OWNERS)],
)
ROWS = [(None, "loose"), ("legal", "suit"), ("sales", None), ("sales", "merger")]


@pytest.fixture
def notes(frame):
    return frame(ROWS, "team string, topic string")


def test_exempt_group_bypasses_row_filters_and_masks(notes):
    tags = {"topic": {"personal": "", "level": "secret"}}
    assert tuples(POLICIES.serve(notes, "notes", ["staff", "owners"], tags)) == ROWS


def test_row_filter_excludes_nulls_and_applies_only_to_named_table(notes):
    assert tuples(POLICIES.serve(notes, "notes", ["staff"])) == ROWS[2:]
    assert tuples(POLICIES.serve(notes, "drafts", ["staff"])) == ROWS


def test_tag_selector_requires_matching_value(notes):
    assert (
        tuples(POLICIES.serve(notes, "drafts", [], {"topic": {"level": "public"}}))
        == ROWS
    )
    assert (
        tuples(POLICIES.serve(notes, "drafts", [], {"topic": {"level": "secret"}}))
        == ROWS[:2]
    )


def test_row_filters_use_unmasked_values_and_queries_use_masked_values(notes):
    masked_df = POLICIES.serve(
        notes, "notes", [], {"team": {"personal": ""}, "topic": {"personal": "yes"}}
    )
    assert tuples(masked_df) == [("?", "?"), ("?", "?")]
    assert masked_df.filter("topic = 'merger' OR topic IS NULL").isEmpty()


def test_policies_can_be_sql_functions(spark, notes):
    spark.sql("CREATE TEMPORARY FUNCTION is_open(team STRING) RETURN team != 'sales'")
    spark.sql(
        "CREATE TEMPORARY FUNCTION initial_only(text STRING) RETURN left(text, 1) || '...'"
    )
    policies = Policies(
        [RowFilter(NameSelector("notes", "team"), sql_function("is_open"))],
        [ColumnMask(NameSelector("notes", "topic"), sql_function("initial_only"))],
    )
    assert tuples(policies.serve(notes, "notes", [])) == [("legal", "s...")]


def test_policy_on_missing_column_fails_closed(frame):
    with pytest.raises(AnalysisException):
        POLICIES.serve(frame([("suit",)], "topic string"), "notes", [])
