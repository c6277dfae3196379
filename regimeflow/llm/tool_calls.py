"""Link tool calls to their results and write them as canonical JSON.

Calls and results of an id are paired in the order of their turns. Arguments
may refer to the result of another call as ``${id}``; calls are put in an order
in which every result exists before it is used. Arguments are checked against
the tools' schemas. All of it is joins, windows and column expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regimeflow.llm.common import staged

REFERENCE = r"\$\{([^}]+)\}"


def with_calls(asking: DataFrame, calls: DataFrame, same_turn: bool) -> DataFrame:
    """``asking`` with ``call``, the latest call of its ``conv_id`` and ``call_id``
    before its ``turn`` (or in it, if ``same_turn``). If there is none, ``early`` is
    true and ``call`` is the first one, or null for an id without calls."""
    both = asking.withColumn("own", F.lit(None).cast("long")).unionByName(
        calls.select("conv_id", "call_id", "turn", F.col("call").alias("own")), allowMissingColumns=True
    )
    is_call = F.col("own").isNotNull()
    by_id = Window.partitionBy("conv_id", "call_id").orderBy("turn", ~is_call if same_turn else is_call, "own")
    before = F.last("own", ignorenulls=True).over(by_id.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    first = F.first("own", ignorenulls=True).over(by_id.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    found = both.withColumns({"before": before, "first": first}).where(~is_call)
    return found.select(*asking.columns, F.coalesce("before", "first").alias("call"), F.col("before").isNull().alias("early"))


def call_levels(calls: DataFrame, known: DataFrame) -> DataFrame:
    """``call`` and ``level``: 0 for calls that need no other, else one more than
    the highest level they need, among ``known`` calls. Calls in a circle, or that
    need an unknown call, have none. Each round settles one level."""
    named = F.explode(F.array_distinct(F.regexp_extract_all("arguments", F.lit(REFERENCE), F.lit(1))))
    needs = calls.select("conv_id", "turn", F.col("call").alias("by"), named.alias("call_id"))
    needs = with_calls(needs, known, same_turn=False).select(F.col("by").alias("call"), F.col("call").alias("need"))
    needs = staged(needs, "needs")
    waiting = needs.select("call").distinct()
    done = staged(calls.select("call").join(waiting, "call", "left_anti").withColumn("level", F.lit(0)), "levels")
    level = 0
    while True:
        level += 1
        ready = (
            needs.join(done.select(F.col("call").alias("need"), "level"), "need", "left")
            .groupBy("call")
            .agg(F.count_if(F.col("level").isNull()).alias("missing"), F.max("level").alias("highest"))
            .where((F.col("missing") == 0) & (F.col("highest") == level - 1))
            .select("call", F.lit(level).alias("level"))
        )
        ready = staged(ready, "levels")
        if ready.isEmpty():
            return done
        done = done.union(ready)


def argument_problems(calls: DataFrame, schemas: DataFrame) -> DataFrame:
    """``call`` and ``problems``, the sorted faults of a call's arguments
    under its tool's schema rows (``tool, field, type, required``)."""
    values = F.from_json("arguments", "map<string,variant>")
    given = calls.select("call", "tool", values.alias("values"))
    tools = schemas.groupBy("tool").agg(F.collect_list(F.struct("field", "type", "required")).alias("fields"))
    kind = lambda value: F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    types = F.create_map(
        *map(F.lit, ("STRING", "string", "BIGINT", "number", "DECIMAL", "number", "DOUBLE", "number", "BOOLEAN", "boolean", "ARRAY", "array", "OBJECT", "object"))
    )
    faults = F.transform(
        "fields",
        lambda f: F.when(~F.map_contains_key("values", f["field"]), F.when(f["required"], F.concat(F.lit("missing "), f["field"])))
        .when(~F.coalesce(types[kind(F.try_element_at("values", f["field"]))] == f["type"], F.lit(False)), F.concat(F.lit("type of "), f["field"])),
    )
    names = F.transform("fields", lambda f: f["field"])
    unknown = F.transform(F.array_except(F.map_keys("values"), names), lambda name: F.concat(F.lit("unknown "), name))
    found = F.when(F.col("fields").isNull(), F.array(F.lit("unknown tool"))).when(F.col("values").isNull(), F.array(F.lit("not an object"))).otherwise(
        F.array_sort(F.array_compact(F.concat(faults, unknown)))
    )
    return given.join(tools, "tool", "left").select("call", found.alias("problems"))


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row per call, and one per result that belongs to none, as ``conv_id``,
    ``level``, ``turn``, ``call_id``, ``status``, ``problems`` and ``record``.

    ``calls`` has ``conv_id, turn, call_id, tool, arguments`` (JSON text),
    ``results`` has ``conv_id, turn, call_id, content``. Sorted by level, turn
    and call id, a conversation's calls come after all they need. ``record`` is
    JSON without white space and with sorted keys at every depth.

    An id may be used again: a result belongs to the latest call of its id up to
    its turn, a reference to the latest one before. ``status`` of a call:
    ``linked``, ``no result``, ``early result`` (before the first call), ``unordered``
    (a circle or an unknown reference; its level is null), ``repeated call`` (the
    id again in the same turn) or ``no id``. Of a result, whose level and problems
    are null: ``repeated result`` (its call has an earlier one) or ``no call``.
    """
    no_id = F.col("conv_id").isNull() | F.col("call_id").isNull()
    calls = staged(calls.withColumn("call", F.monotonically_increasing_id()), "calls")
    same = Window.partitionBy("conv_id", "call_id", "turn", F.when(no_id, F.col("call"))).orderBy("tool", "arguments", "call")
    calls = staged(calls.withColumn("again", F.row_number().over(same) > 1), "calls")
    known = calls.where(~no_id & ~F.col("again"))
    found = with_calls(results.where(~no_id), known, same_turn=True)
    order = Window.partitionBy("call", F.when(F.col("call").isNull(), F.struct("conv_id", "call_id"))).orderBy("early", "turn", "content")
    found = staged(found.withColumn("place", F.row_number().over(order)), "results")
    first = F.col("call").isNotNull() & (F.col("place") == 1)
    answers = found.where(first).select("call", "content", "early")
    linked = calls.join(answers, "call", "left").join(call_levels(calls, known), "call", "left").join(argument_problems(calls, schemas), "call")
    status = (
        F.when(no_id, "no id")
        .when(F.col("again"), "repeated call")
        .when(F.col("level").isNull(), "unordered")
        .when(F.col("early").isNull(), "no result")
        .when(F.col("early"), "early result")
        .otherwise("linked")
    )
    linked = linked.withColumn("status", status).drop("call", "again", "early")
    alone = found.where(~first).withColumn("status", F.when(F.col("call").isNull(), "no call").otherwise("repeated result"))
    alone = alone.drop("call", "early", "place").unionByName(results.where(no_id).withColumn("status", F.lit("no call")))
    linked = linked.unionByName(alone, allowMissingColumns=True)
    arguments = F.coalesce(F.to_json(F.try_parse_json("arguments")), F.lit("null"))
    quoted = lambda name: F.coalesce(F.regexp_extract(F.to_json(F.array(F.col(name))), r"(?s)^\[(.*)\]$", 1), F.lit("null"))
    record = F.concat(
        F.lit('{"arguments":'), arguments, F.lit(',"id":'), quoted("call_id"), F.lit(',"result":'), quoted("content"),
        F.lit(',"tool":'), quoted("tool"), F.lit("}"),
    )
    return linked.select("conv_id", "level", "turn", "call_id", "status", "problems", record.alias("record"))
