import os
from datetime import UTC, date, datetime
from pathlib import Path

import pytest

from smeltery.environment import BRONZE_LINES, Environment
from smeltery.plans.bronze.raw_import import land_order_lines
from smeltery.sources.raw import read_raw
from smeltery.sources.versions import SchemaError
from smeltery.streaming.ingest import MALFORMED_LINES, describe_runs, ingest_order_lines
from tests.comparison import assert_same_rows, tuples
from tests.stops import stopped_at_commit


def write_landing_file(
    env: Environment, name: str, text: str, written: datetime | None = None
) -> None:
    path = Path(env.landing("order_items"), name)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text)
    if written:
        os.utime(path, (written.timestamp(), written.timestamp()))


@pytest.mark.parametrize("when", ["before", "after"])
def test_rows_are_ingested_exactly_once_and_unchanged_after_restart(
    spark, env, odd_shop, when
):
    raw_df = read_raw(spark, odd_shop, "raw_order_items")
    bronze = env.table(BRONZE_LINES)
    land_order_lines(env, raw_df)
    with stopped_at_commit(bronze, when):
        ingest_order_lines(env, files_per_batch=5)
    bronze_df = bronze.read(ingest_order_lines(env))
    assert_same_rows(bronze_df.select(*raw_df.columns), raw_df.replace("", None))
    assert bronze_df.filter(
        "ingested_at IS NULL OR NOT contains(source_file, string(landing_date)) <=> true"
    ).isEmpty()


def test_runs_ingest_only_unprocessed_files_regardless_of_age(env):
    runs = [ingest_order_lines(env)]
    write_landing_file(env, "lines_2025-11-03.csv", "order_id,note\n1,a\n1,a\n")
    runs += [ingest_order_lines(env), ingest_order_lines(env)]
    write_landing_file(
        env,
        "belated.csv",
        "order_id,note\n2,b\n",
        written=datetime(2020, 5, 6, 12, tzinfo=UTC),
    )
    runs += [ingest_order_lines(env)]
    assert runs[1] == runs[2]
    summary_df = describe_runs(env.table(BRONZE_LINES), runs)
    assert tuples(summary_df) == [
        (date(2020, 5, 6), 4, 1, 1),
        (date(2025, 11, 3), 2, 2, 1),
    ]


def test_columns_match_by_name_and_schema_evolution_is_opt_in(env):
    bronze = env.table(BRONZE_LINES)
    write_landing_file(env, "first.csv", "order_id,quantity,unit_price\n1,2,9.99\n")
    ingest_order_lines(env)
    write_landing_file(
        env, "second [50%].csv", '\ufeff"Unit_Price", order_id\r\n5.00,2\r\n'
    )
    committed_version = ingest_order_lines(env)
    write_landing_file(env, "third.csv", "coupon,order_id\nSPRING,3\n")
    with pytest.raises(SchemaError, match="coupon"):
        ingest_order_lines(env)
    assert bronze.latest() == committed_version
    ingest_order_lines(env, allow_new_columns=True)
    assert tuples(bronze.read(), "order_id", "quantity", "unit_price", "coupon") == [
        (1, "2", "9.99", None),
        (2, None, "5.00", None),
        (3, None, None, "SPRING"),
    ]


@pytest.mark.parametrize("header", ["1,2", "order_id,order_id", "order_id,source_file"])
def test_invalid_header_fails_ingestion_until_corrected(env, header):
    write_landing_file(env, "lines.csv", f"{header}\n1,2\n")
    with pytest.raises(SchemaError, match="lines.csv"):
        ingest_order_lines(env)
    write_landing_file(env, "lines.csv", "order_id,quantity\n1,2\n")
    assert tuples(
        env.table(BRONZE_LINES).read(ingest_order_lines(env)), "order_id", "quantity"
    ) == [(1, "2")]


@pytest.mark.parametrize("when", ["before", "after"])
def test_malformed_records_are_quarantined_with_raw_text(env, caplog, when):
    # Synthetic malformed records, mapped to their expected quarantine reasons.
    malformed = {
        "2,$1,049.50,2025-11-03": "too_many_fields",
        '3,"1,5"': "too_few_fields",
        "A-7, 5 ,2025-11-03": "bad_value",
        '5,"a ""b""",': "bad_value",
        "6,5,2025": "bad_value",
    }
    write_landing_file(
        env,
        "2025-11-04.csv",
        "\n".join(
            ["order_id,unit_price,landing_date", '1,"$1,049.50",2025-11-03', *malformed]
        ),
    )
    with stopped_at_commit(env.table(MALFORMED_LINES), when):
        ingest_order_lines(env)
    assert tuples(
        env.table(BRONZE_LINES).read(ingest_order_lines(env)), "order_id", "unit_price"
    ) == [(1, "$1,049.50")]
    quarantined = tuples(
        env.table(MALFORMED_LINES).read(), "raw_record", "reason", "landing_date"
    )
    assert quarantined == [
        (*record, date(2025, 11, 4)) for record in sorted(malformed.items())
    ]
    assert "loaded 1 records and quarantined 5" in caplog.text
