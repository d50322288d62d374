import json
import random
from datetime import datetime
from decimal import Decimal

import pytest

from smeltery.sources.files import (
    csv_writer,
    infer_format,
    read_back_csv,
    read_delivery,
)
from tests.comparison import tuples
from tests.tables import EDGE_CASE_TEXTS

TEXT_SCHEMA = "first string, last string"


@pytest.fixture
def awkward(frame):
    # Generate random strings containing CSV special characters.
    rng = random.Random(3)
    random_texts = [
        "".join(rng.choices("a ,\"\\\n\r\t#'", k=rng.randrange(1, 6)))
        for _ in range(500)
    ]
    texts = EDGE_CASE_TEXTS + random_texts
    return frame(
        [(None, None), ("first", "last"), *zip(texts, reversed(texts), strict=True)],
        TEXT_SCHEMA,
    )


def test_csv_delivery_preserves_values_except_empty_strings(spark, awkward, tmp_path):
    csv_writer(awkward).save(str(tmp_path / "out"))
    result_df = read_delivery(spark, str(tmp_path / "out"), "csv")
    assert result_df.dtypes == awkward.dtypes
    assert tuples(result_df) == tuples(awkward.replace("", None))


def test_csv_round_trip_is_lossless(spark, awkward, tmp_path):
    csv_writer(awkward).save(str(tmp_path / "out"))
    assert tuples(read_back_csv(spark, str(tmp_path / "out"), TEXT_SCHEMA)) == tuples(
        awkward
    )


def test_csv_delivery_handles_bom_and_crlf_line_endings(spark, tmp_path):
    (tmp_path / "export.csv").write_bytes(
        '\ufefffirst,last\r\n007,"a\r\nb"\r\nc,d\r\n'.encode()
    )
    result_df = read_delivery(spark, str(tmp_path), "csv")
    assert result_df.columns == ["first", "last"]
    assert tuples(result_df) == [("007", "a\nb"), ("c", "d")]


@pytest.mark.parametrize("name", ["orders.json", "orders.jsonl"])
def test_json_preserves_decimal_and_timestamp_precision(spark, tmp_path, name):
    record = {"amount": 1234567890.12, "at": "2025-11-01T10:00:00.000001", "note": ""}
    path = tmp_path / name
    path.write_text(
        json.dumps([record], indent=2) if name.endswith(".json") else json.dumps(record)
    )
    df = read_delivery(
        spark,
        str(path),
        infer_format(name),
        "amount decimal(12,2), at timestamp_ntz, note string",
    )
    assert tuples(df) == [
        (Decimal("1234567890.12"), datetime(2025, 11, 1, 10, 0, 0, 1), None)
    ]


@pytest.mark.parametrize(
    "text", ["id,name\nseven,a\n", "name,id\n1,2\n"], ids=["wrong type", "wrong header"]
)
def test_delivery_with_schema_mismatch_raises(spark, tmp_path, text):
    (tmp_path / "rows.csv").write_text(text)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_delivery(spark, str(tmp_path), "csv", "id int, name string").collect()


def test_unknown_format_raises(spark, tmp_path):
    with pytest.raises(ValueError, match="unknown format"):
        read_delivery(spark, str(tmp_path), "xlsx")
    with pytest.raises(ValueError, match="cannot tell the format"):
        infer_format("orders.xlsx")
