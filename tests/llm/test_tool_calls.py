import json

from sitrep.llm.tool_calls import link_tool_calls

CALLS = "conv_id long, call_id string, turn int, tool string, arguments string, after string, depth string"
# Chat turns made up for the test.
SCHEMAS = [("search", "query", "string", True), ("search", "limit", "integer", False), ("rate", "value", "number", True)]


def linked(spark, calls, results):
    found = link_tool_calls(spark.createDataFrame([(*c, "x") for c in calls], CALLS),
                            spark.createDataFrame(results, "conv_id long, call_id string, content string"),
                            spark.createDataFrame(SCHEMAS, "tool string, name string, type string, required boolean"))
    return [tuple(r) for r in found.orderBy("conv_id", "position").collect()]


def test_order_errors_and_canonical_json(spark):
    calls = [(1, "b", 5, "search", '{ "query":"é \\"q\\"", "limit": 3}', None), (1, "a", 1, "rate", '{"value": 1.5}', "b"),
             (1, "c", 2, "search", '{"limit": "3", "more": {"z": 1, "a": [1, 2]}}', "a"), (1, "a", 9, "rate", "{}", None),
             (1, "d", 3, "none", "[1]", "gone"), (2, "a", 1, "rate", "broken", None), (2, None, 1, "rate", None, None), (None, "a", 1, "rate", None, None)]
    results = [(1, i, f"done {i}") for i in "abcd"] + [(1, "a", "a second"), (1, "zz", "no call"), (None, None, None)]
    found = linked(spark, calls, results)
    assert [f[:5] for f in found] == [
        (1, 0, "d", 0, ["unknown tool", "arguments are no JSON object"]), (1, 1, "b", 0, []), (1, 2, "a", 1, []),
        (1, 3, "c", 2, ["missing: query", "no integer: limit", "unknown: more"]),
        (2, 0, "a", 0, ["no result", "arguments are no JSON object"])]
    assert found[3][5] == '{"arguments":{"limit":"3","more":{"a":[1,2],"z":1}},"id":"c","name":"search","result":"done c"}'
    assert json.loads(found[1][5])["arguments"] == {"limit": 3, "query": 'é "q"'}


def test_long_chain_and_circle(spark):
    chain = [(7, f"c{i}", 100 - i, "rate", '{"value":1}', f"c{i - 1}" if i else None) for i in range(70)]
    circle = [(8, "a", 1, "rate", '{"value":1}', "b"), (8, "b", 2, "rate", '{"value":1}', "a"), (8, "c", 3, "rate", '{"value":1}', "b")]
    found = linked(spark, chain + circle, [(c[0], c[1], None) for c in chain + circle])
    assert [(f[2], f[3]) for f in found if f[0] == 7] == [(f"c{i}", i) for i in range(70)]
    assert [f[4] for f in found if f[0] == 8] == [["circle"]] * 3
    assert linked(spark, [], []) == []
