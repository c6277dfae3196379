"""Linking, order, validation and canonical form. All turns are made up for the test."""

import json

from regimeflow.llm import tool_calls as tc

CALL = "conv_id long, turn long, call_id string, tool string, arguments string"
RESULT = "conv_id long, turn long, call_id string, content string"
SCHEMA = "tool string, field string, type string, required boolean"


def test_link(spark):
    calls = [
        (1, 3, "a", "add", '{"y": 2, "x": {"b": 1, "a": [1, "é"]}}'), (1, 1, "b", "add", '{"x": "${a}", "y": "${c}"}'), (1, 5, "c", "say", '{"t": "${a}"}'),
        (1, 7, "d", "say", '{"t": "${e}"}'), (1, 8, "e", "say", '{"t": "${d}"}'), (1, 9, "f", "say", "not json"), (1, 9, "f", "say", "not json"),
        (2, 1, "a", "gone", "{}"), (2, 2, "g", "say", '{"t": 5, "u": 1}'), (2, 3, "h", "say", None), (None, 1, "a", "say", "{}"), (2, 4, None, "say", "{}"),
        (2, 5, "i", "say", '{"t": "${nowhere}"}'),
    ]
    results = [(1, 4, "a", 'said "3"\n'), (1, 4, "a", "zz"), (1, 6, "c", None), (2, 0, "g", "early"), (3, 1, "a", "no call"), (None, 1, "a", "x")]
    schemas = [("add", "x", "object", True), ("add", "y", "number", True), ("say", "t", "string", True)]
    linked = tc.link_tool_calls(spark.createDataFrame(calls, CALL), spark.createDataFrame(results, RESULT), spark.createDataFrame(schemas, SCHEMA))
    own = ("repeated call", "no id", "repeated result", "no call")
    rows = linked.collect()
    assert sorted((r.status, str(r.conv_id), r.turn, str(r.call_id)) for r in rows if r.status in own) == [
        ("no call", "3", 1, "a"), ("no call", "None", 1, "a"), ("no id", "2", 4, "None"), ("no id", "None", 1, "a"),
        ("repeated call", "1", 9, "f"), ("repeated result", "1", 4, "a"),
    ]
    got = {(r.conv_id, r.call_id): r for r in rows if r.status not in own}
    assert len(got) == len(rows) - 6 == 10
    one = {k[1]: (r.level, r.status) for k, r in got.items() if k[0] == 1}
    assert one == {"a": (0, "linked"), "c": (1, "linked"), "b": (2, "no result"), "d": (None, "unordered"), "e": (None, "unordered"), "f": (0, "no result")}
    assert {k[1]: (r.level, r.status) for k, r in got.items() if k[0] == 2} == {
        "a": (0, "no result"), "g": (0, "early result"), "h": (0, "no result"), "i": (None, "unordered")
    }
    problems = {k: r.problems for k, r in got.items() if r.problems}
    assert problems == {
        (1, "b"): ["type of x", "type of y"], (1, "f"): ["not an object"], (2, "a"): ["unknown tool"],
        (2, "g"): ["type of t", "unknown u"], (2, "h"): ["not an object"],
    }
    for (_, call_id), r in got.items():
        record = json.loads(r.record)
        assert record["id"] == call_id
        assert r.record == json.dumps(record, sort_keys=True, separators=(",", ":"), ensure_ascii=False)
    assert json.loads(got[1, "a"].record)["result"] == 'said "3"\n'


def test_ids_used_again(spark):
    """Turns made up for the test: each numbers its calls anew."""
    calls = [(1, 1, "call_0", "say", '{"t": "one"}'), (1, 3, "call_0", "say", '{"t": "${call_0}"}'), (1, 5, "call_0", "say", '{"t": "three"}')]
    results = [(1, 2, "call_0", "first"), (1, 4, "call_0", "second")]
    linked = tc.link_tool_calls(
        spark.createDataFrame(calls, CALL), spark.createDataFrame(results, RESULT), spark.createDataFrame([("say", "t", "string", True)], SCHEMA)
    )
    got = sorted((r.turn, r.level, r.status, json.loads(r.record)["result"]) for r in linked.collect())
    assert got == [(1, 0, "linked", "first"), (3, 1, "linked", "second"), (5, 0, "no result", None)]


def test_empty(spark):
    none = [spark.createDataFrame([], s) for s in (CALL, RESULT, SCHEMA)]
    assert tc.link_tool_calls(*none).count() == 0
