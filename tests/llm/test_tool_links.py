"""Tool calls and results; all turns are made up for the test."""

import json
import random
from decimal import Decimal

from statcanon.llm.tool_links import canonical_json, link_calls


def test_links_order_validation_and_json(spark):
    calls = spark.createDataFrame([
        (1, 1, "a", "add", '{"y": 2, "x": 1}', None), (1, 3, "b", "add", '{"x": "1"}', "a"), (1, 5, "c", "add", "{oops", "b"),
        (1, 7, "d", "none", "{}", "e"), (2, 1, "p", "add", '{"x":3}', "q"), (2, 2, "q", "add", None, "p")],
        "conv_id long, turn long, call_id string, name string, arguments string, after string")
    results = spark.createDataFrame([(1, 4, "a", "later"), (1, 2, "a", "3"), (2, 3, "a", "other")], "conv_id long, turn long, call_id string, content string")
    fields = spark.createDataFrame([("add", "x", "number", True), ("add", "y", "number", False)], "name string, field string, kind string, required boolean")
    out = {r.call_id: r for r in link_calls(calls, results, fields).collect()}
    assert [out[c].depth for c in "abcdpq"] == [0, 1, 2, 0, None, None]
    assert [out[c].valid for c in "abcdpq"] == [True, False, False, False, True, False]
    assert (out["a"].json, out["a"].content, out["b"].content, out["c"].json) == ('{"x":1,"y":2}', "3", None, None)


def test_canonical_json_keeps_every_digit(spark):
    cases = {
        "1": "1", "1e0": "1", "1.0": "1", "10e-1": "1", "-0.0": "0", "0e5": "0", "1200": "1200", "0.00120": "0.0012", "-12.50": "-12.5", "1e-9": "1e-9", "25e30": "2.5e31",
        "1234567890123456789012345678901234567890.5": "1.2345678901234567890123456789012345678905e39",
        '{"b": [1.0, "1.0", "s\\"n,1"], "a": {"n": null, "": true}}': '{"a":{"":true,"n":null},"b":[1,"1.0","s\\"n,1"]}',
        "{1: 2}": None, "01": None, "1.": None, "[1 2]": None, "": None, '{"a"': None}
    rows = spark.createDataFrame([(k,) for k in cases], "text string")
    assert {r.text: r.json for r in rows.withColumn("json", canonical_json(rows.text)).collect()} == cases


def test_canonical_numbers_equal_the_originals(spark):
    draw = random.Random(8)
    texts = [f"{draw.choice(['', '-'])}{draw.randint(0, 10 ** draw.randint(0, 45))}" + draw.choice(["", f".{draw.randint(0, 10**9)}", ".000"])
             + draw.choice(["", f"e{draw.randint(-40, 40)}", "E+07"]) for _ in range(400)]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    for r in rows.withColumn("json", canonical_json(rows.text)).collect():
        assert Decimal(r.json) == Decimal(r.text) and float(json.loads(r.json)) == float(r.text)


def test_canonical_json_of_long_strings(spark):
    texts = ["word " * 40_000, "\\" * 30_000 + '"', 'say "1.0"\n' * 20_000]
    rows = spark.createDataFrame([(i, json.dumps({"query": t, "limit": 1.0})) for i, t in enumerate(texts)], "i int, text string")
    for r in rows.withColumn("json", canonical_json(rows.text)).collect():
        assert json.loads(r.json) == {"query": texts[r.i], "limit": 1} and r.json.startswith('{"limit":1,')
