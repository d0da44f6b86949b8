"""Tool calls of chats, linked with their results and written as canonical JSON.

Calls and results are joined by identifier, put in topological order (a call
comes after the one it builds on), checked against the tools' schemas, and
serialised with sorted keys and no white space.  All of it is Spark SQL
functions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitrep.llm.common import bounded_broadcast, running_total
from sitrep.operators.latest import materialize

_KEYS = ["conv_id", "call_id"]
#: JSON types and the start of Spark's name for such values.
_TYPES = {"string": "STRING", "integer": "BIGINT", "number": "BIGINT|DOUBLE|FLOAT|DECIMAL", "boolean": "BOOLEAN",
          "array": "ARRAY", "object": "OBJECT"}


def _depths(calls: DataFrame) -> DataFrame:
    """``depth``: how many calls come before each one; NULL in and behind a circle.

    Every turn doubles the distance that a call sees along its predecessors, so a
    chain of n calls takes log2(n) joins."""
    up = calls.select("conv_id", F.col("call_id").alias("after"), F.lit(True).alias("known"))
    state = materialize(calls.select(*_KEYS, "after").join(up, ["conv_id", "after"], "left").select(
        *_KEYS, F.when(F.col("known"), F.col("after")).alias("up"), F.when(F.col("known"), 1).otherwise(0).alias("depth")), "depths")
    longest = state.count()
    for _ in range(max(1, longest).bit_length()):
        if state.where("up IS NOT NULL").isEmpty():
            break
        above = state.select("conv_id", F.col("call_id").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"))
        state = materialize(state.join(above, ["conv_id", "up"], "left").select(
            *_KEYS, F.col("next").alias("up"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")), "depths")
    return state.select(*_KEYS, F.when(F.col("up").isNull(), F.col("depth")).alias("depth"))


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row for each call in its chat's order: ``conv_id``, ``position`` (from
    0), ``call_id``, ``depth``, ``errors`` (none if valid) and ``message`` (JSON).

    ``calls``: conv_id, call_id, turn, tool, arguments (JSON text), after (call_id
    of the call it builds on, or NULL).  ``results``: conv_id, call_id, content.
    ``schemas``: tool, name, type (a JSON type), required; a row for each parameter.

    Rows without an identifier can't be linked and are left out.  Of repeated
    calls the first by turn counts, of repeated results the smallest.  A
    predecessor that doesn't exist is none.  Calls in a circle have no depth, come
    first and carry an error, as do calls without result, of unknown tools, and
    with arguments that are no JSON object, missing, unknown or of another type.
    Other columns are not read."""
    body = F.struct("turn", "tool", "arguments", "after")
    unique = materialize(calls.where("conv_id IS NOT NULL AND call_id IS NOT NULL").groupBy(*_KEYS)
                         .agg(F.min(body).alias("call")).select(*_KEYS, "call.*"), "calls")
    answers = results.groupBy(*_KEYS).agg(F.min(F.coalesce("content", F.lit(""))).alias("content"))
    tools = schemas.groupBy("tool").agg(F.collect_set(F.struct("name", "type", "required")).alias("parameters"))
    rows = (unique.join(_depths(unique), _KEYS).join(answers.hint("shuffle_hash"), _KEYS, "left").join(bounded_broadcast(tools, 10_000), "tool", "left")
            .withColumn("given", F.from_json("arguments", "map<string,variant>")))
    types = "map(" + ", ".join(f"'{k}', '^({v})'" for k, v in _TYPES.items()) + ")"
    errors = F.expr(f"""array_compact(concat(
        array(CASE WHEN depth IS NULL THEN 'circle' END, CASE WHEN content IS NULL THEN 'no result' END,
              CASE WHEN parameters IS NULL THEN 'unknown tool' END,
              CASE WHEN given IS NULL OR try_parse_json(arguments) IS NULL THEN 'arguments are no JSON object' END),
        coalesce(array_sort(transform(parameters, p -> CASE
            WHEN NOT map_contains_key(given, p.name) THEN CASE WHEN p.required THEN 'missing: ' || p.name END
            WHEN NOT schema_of_variant(given[p.name]) RLIKE {types}[p.type] THEN 'no ' || p.type || ': ' || p.name END)), array()),
        coalesce(array_sort(transform(array_except(map_keys(given), transform(parameters, p -> p.name)), k -> 'unknown: ' || k)), array())))""")
    message = F.to_json(F.struct(F.expr("try_parse_json(arguments)").alias("arguments"), F.col("call_id").alias("id"),
                                 F.col("tool").alias("name"), F.col("content").alias("result")))
    placed = running_total(rows.select(*_KEYS, "depth", "turn", errors.alias("errors"), message.alias("message")),
                           ["conv_id", "depth", "turn", "call_id"], None, "row")
    first = placed.groupBy("conv_id").agg(F.min("row").alias("first"))
    return placed.join(first, "conv_id").select("conv_id", (F.col("row") - F.col("first")).alias("position"), "call_id",
                                                "depth", "errors", "message")
