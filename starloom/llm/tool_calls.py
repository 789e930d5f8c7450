"""Linking of tool calls and their results in chat data, as canonical JSON messages.

Calls and results are reduced to one row per conversation and call id, then
joined by it. A call may use the result of another call; following those links
in doubling steps gives every call its place in a topological order without
ever gathering a conversation in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.storage import stored

#: Kinds that a schema may ask for, and what Spark calls such values.
KINDS = {"string": "STRING", "integer": "BIGINT", "number": "BIGINT|DOUBLE|FLOAT|DECIMAL.*", "boolean": "BOOLEAN",
         "array": "ARRAY<.*", "object": "OBJECT<.*"}


def _link(conversation: str, call: str) -> Column:
    """One text for a conversation and a call id; null without a call id, a null conversation stands for itself."""
    return F.when(F.col(call).isNotNull(), F.to_json(
        F.struct(F.col(conversation).cast("string").alias("c"), F.col(call).cast("string").alias("i"))))


def _own_link() -> Column:
    """The same for a row itself. A row without a call id gets a text that no other row has."""
    return F.coalesce(_link("conv_id", "call_id"), F.concat(F.lit("row "), F.monotonically_increasing_id()))


def _depths(calls: DataFrame) -> DataFrame:
    """link and depth: how many calls in a row a call builds on; null if it builds on itself.

    Each round doubles the distance covered, so chains of n calls take log2(n) rounds.
    """
    known = calls.select(F.col("link").alias("known"))
    current = stored(calls.join(known, F.col("after") == F.col("known"), "left").select(
        "link", F.col("known").alias("ahead"), F.col("known").isNotNull().cast("long").alias("depth")), "call-depths")
    for _ in range(max(1, current.count()).bit_length() + 1):
        if current.filter(F.col("ahead").isNotNull()).isEmpty():
            break
        further = current.select(F.col("link").alias("ahead"), F.col("ahead").alias("next"), F.col("depth").alias("more"))
        current = stored(current.join(further, "ahead", "left").select(
            "link", F.col("next").alias("ahead"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")), "call-depths")
    return current.select("link", F.when(F.col("ahead").isNull(), F.col("depth")).alias("depth"))


def _errors() -> Column:
    """What is wrong with `given` (arguments by name) under `parameters`."""
    kinds = F.create_map(*[F.lit(x) for pair in KINDS.items() for x in pair])
    given = F.coalesce("given", F.create_map().cast("map<string,variant>"))

    def error(p: Column) -> Column:
        value = F.element_at(given, p["name"])
        found = F.coalesce(F.schema_of_variant(value), F.lit("VOID"))
        wrong = ~F.coalesce(F.regexp_like(found, F.concat(F.lit("^("), F.element_at(kinds, p["kind"]), F.lit(")$"))), F.lit(False))
        return (F.when((found == "VOID") & p["required"], F.concat(F.lit("missing "), p["name"]))
                .when((found != "VOID") & wrong, F.concat(p["name"], F.lit(" is no "), p["kind"])))

    unknown = F.transform(F.array_except(F.map_keys(given), F.transform("parameters", lambda p: p["name"])),
                          lambda name: F.concat(F.lit("unknown "), name))
    return (F.when(F.col("link").isNull(), F.array(F.lit("no call")))
            .when(F.col("given").isNull(), F.array(F.lit("arguments are no JSON object")))
            .when(F.col("parameters").isNull(), F.array(F.lit("unknown tool")))
            .otherwise(F.sort_array(F.concat(F.filter(F.transform("parameters", error), lambda e: e.isNotNull()), unknown))))


def link_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row for each call, and for each result without a call.

    calls: conv_id, turn, call_id, tool, arguments (JSON text) and after (the
    call_id whose result it uses, or null). results: conv_id, turn, call_id and
    content. schemas: tool, name, kind (a key of KINDS) and required; one row per parameter.
    Other columns are ignored.

    Rows that repeat a conversation and call id count as one: the one of the
    lowest turn, then the lowest in text order. Calls and results without a call
    id each stay a row of their own, repeated ones too; nothing links to them,
    but such a call may build on another. A missing result is null, as is any
    other missing part of the message; `after` naming no known call is ignored. Returns conv_id, call_id, depth (every call comes
    after the calls of lower depth that it builds on; null in a circle and
    without a call), turn, errors (empty if the arguments fit the schema) and
    message: JSON with sorted keys and no spare white space. Empty tables give an empty one.
    """
    one_call = calls.withColumn("link", _own_link()).groupBy("link").agg(F.min(F.struct(
        "turn", "tool", "arguments", _link("conv_id", "after").alias("after"),
        "conv_id", "call_id")).alias("call")).select("link", "call.*")
    one_call = stored(one_call, "tool-calls")
    one_result = results.withColumn("row_link", _own_link()).groupBy("row_link").agg(
        F.min(F.struct("turn", "content", "conv_id", "call_id")).alias("result")).withColumn(
        "result_link", _link("result.conv_id", "result.call_id"))
    parameters = schemas.filter(F.col("name").isNotNull()).groupBy(F.col("tool").alias("known_tool")).agg(
        F.sort_array(F.collect_set(F.struct("name", "kind", F.coalesce("required", F.lit(False)).alias("required")))).alias("parameters"))
    parsed = F.try_parse_json("arguments")
    is_object = F.schema_of_variant(parsed).startswith("OBJECT")
    linked = (one_call.join(_depths(one_call), "link")
              .join(parameters, F.col("tool") == F.col("known_tool"), "left")
              .join(one_result, F.col("link") == F.col("result_link"), "full_outer")
              .withColumn("parsed", F.when(is_object, parsed))
              .withColumn("given", F.col("parsed").cast("map<string,variant>")))
    call_id = F.coalesce("call_id", "result.call_id")
    message = F.to_json(F.struct(F.col("parsed").alias("arguments"), call_id.alias("call_id"),
                                 F.col("result.content").alias("result"), F.col("tool").alias("tool")), {"ignoreNullFields": "false"})
    return linked.select(F.coalesce("conv_id", "result.conv_id").alias("conv_id"), call_id.alias("call_id"), "depth",
                         F.coalesce("turn", "result.turn").alias("turn"), _errors().alias("errors"), message.alias("message"))
