"""Tests for JSON object parsing. The malformed payloads are synthetic."""

import json
import random

from smeltery.functions.json_objects import json_integer, parse_json_object, json_string
from tests.tables import EDGE_CASE_PARAMETERS

JSON_EDGE_CASES = [
    '{"client": "a",}',
    '{"client": "a"}]}',
    '{"client": "a"}}',
    '{"rows": 01}',
    '{"rows": NaN}',
    '{"rows": +1}',
    '{"rows": 10e-1}',
    '{"rows": 1E0}',
    '{"rows": -0}',
    '{"rows": -9223372036854775808}',
    '{"rows": 1e999}',
    '{"client": "raw\nbreak"}',
    '{"other": "bad \\x escape"}',
    '{"other": [1, 2}',
    '{"_seal": "mine", "client": "a"}',
    '{"client": {"a": 1, "b": 2}, "rows": 4}',
    '{"client": ["a"], "rows": true}',
    '{"client": ""}',
    "{}{}",
    '"text"',
    '[{"client": "a"}]',
    '{"rows": ' + "9" * 60 + ', "client": "a"}',
    '{"client": "a"} // note',
    "\n{}\t",
    "7",
]


def parse_strict_json(text: str | None) -> tuple:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        parsed = json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        parsed = None
    if not isinstance(parsed, dict):
        return False, None, None
    client = parsed.get("client")
    rows = parsed.get("rows")
    is_int64 = type(rows) is int and -(2**63) <= rows < 2**63
    return True, client if isinstance(client, str) else None, rows if is_int64 else None


def parse_with_spark(frame, texts) -> dict:
    parsed = parse_json_object("text", ["client", "rows"])
    parsed_df = frame([(text,) for text in texts], "text string").select(
        "text",
        parsed.isNotNull(),
        json_string(parsed["client"]),
        json_integer(parsed["rows"]),
    )
    return {text: tuple(values) for text, *values in parsed_df.collect()}


def test_parsed_fields_match_strict_parser(frame):
    texts = EDGE_CASE_PARAMETERS + JSON_EDGE_CASES
    assert parse_with_spark(frame, texts) == {
        text: parse_strict_json(text) for text in texts
    }


def test_nested_duplicate_keys_are_rejected_only_in_requested_fields(frame):
    requested = '{"client": {"a": 1, "a": 2}, "rows": 4}'
    ignored = '{"via": {"a": 1, "a": 2}, "rows": 4}'
    assert parse_with_spark(frame, [requested, ignored]) == {
        requested: (False, None, None),
        ignored: (True, None, 4),
    }


def test_truncated_and_corrupted_payloads_match_strict_parser(frame):
    payload = '{"client": "c\\u00e9", "via": {"hops": [1, 2.5, null]}, "rows": 120, "note": "x"}'
    rng = random.Random(5)
    truncated = [payload[:end] for end in range(len(payload) + 1)]
    corrupted = [
        payload[:i] + rng.choice('{}[],:" 0e-') + payload[i + 1 :]
        for i in list(range(len(payload))) * 5
    ]
    assert parse_with_spark(frame, truncated + corrupted) == {
        text: parse_strict_json(text) for text in truncated + corrupted
    }
