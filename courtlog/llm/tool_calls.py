"""Tool calls of chat logs: joined with their results, checked, ordered and written as canonical JSON.

An assistant message can hold several calls, each with an identifier; a tool
message answers one of them. Calls and results are hash-joined by conversation
and identifier. Arguments are checked against the tool's schema. A call can use
another's result, named as ``{"$result": "<identifier>"}`` anywhere in its
arguments, and is then placed after it whatever the order of the log.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlog.llm.storage import stored

RESULT = "$result"
TYPES = {"object": dict, "array": list, "string": str, "boolean": bool, "null": type(None), "integer": int, "number": (int, float)}
LINKED = ("conversation string, call_id string, turn long, position int, name string, result_turn long, status string, "
          "errors array<string>, uses array<string>, record string")


def canonical(value: object) -> str:
    """JSON with sorted keys and no spaces, so equal values give equal texts."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def schema_errors(value: object, schema: Mapping, at: str = "arguments") -> list[str]:
    """What a value breaks of a JSON schema's type, enum, required, properties, additionalProperties and items."""
    if isinstance(value, dict) and set(value) == {RESULT}:
        return []  # known only when the call runs
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    fits = lambda kind: isinstance(value, TYPES[kind]) and (kind == "boolean" or not isinstance(value, bool))
    if kinds and not any(map(fits, kinds)):
        return [f"{at}: not of type {' or '.join(kinds)}"]
    errors = [f"{at}: not one of the allowed values"] if "enum" in schema and value not in schema["enum"] else []
    if isinstance(value, dict):
        known = schema.get("properties", {})
        errors += [f"{at}.{name}: missing" for name in schema.get("required", []) if name not in value]
        for name in sorted(value):
            if name in known:
                errors += schema_errors(value[name], known[name], f"{at}.{name}")
            elif schema.get("additionalProperties", True) is False:
                errors.append(f"{at}.{name}: not allowed")
    if isinstance(value, list) and "items" in schema:
        for i, item in enumerate(value):
            errors += schema_errors(item, schema["items"], f"{at}[{i}]")
    return errors


def results_used(value: object) -> set[str]:
    """Identifiers of the calls whose results a value names."""
    if isinstance(value, dict):
        if set(value) == {RESULT} and isinstance(value[RESULT], str):
            return {value[RESULT]}
        value = list(value.values())
    return set().union(*map(results_used, value)) if isinstance(value, list) else set()


def _checked(schemas: Mapping[str, Mapping]):
    def record(row: dict) -> dict:
        errors, uses, arguments = [], set(), row["arguments"]
        if row["status"] != "no call":
            try:
                arguments = json.loads(arguments or "")
                canonical(arguments).encode()
            except (ValueError, RecursionError):
                errors, arguments = ["arguments: not JSON"], row["arguments"]
            else:
                uses = results_used(arguments)
                errors = schema_errors(arguments, schemas[row["name"]]) if row["name"] in schemas else ["name: unknown tool"]
        call = None if row["status"] == "no call" else {"id": row["call_id"], "name": row["name"], "arguments": arguments}
        return {k: row[k] for k in ("conversation", "call_id", "turn", "position", "name", "result_turn", "status")} | {
            "errors": errors, "uses": sorted(uses), "record": canonical({"call": call, "result": row["result"]})}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text, numbers = pa.string(), pa.int64()
        schema = pa.schema([("conversation", text), ("call_id", text), ("turn", numbers), ("position", pa.int32()), ("name", text), ("result_turn", numbers),
                            ("status", text), ("errors", pa.list_(text)), ("uses", pa.list_(text)), ("record", text)])
        for batch in batches:
            yield pa.RecordBatch.from_pylist([record(row) for row in batch.to_pylist()], schema=schema)
    return run


def link_tool_calls(messages: DataFrame, schemas: Mapping[str, Mapping]) -> DataFrame:
    """One row per tool call, and per result without a call.

    ``messages`` has conversation, turn, text, ``calls`` (array of id, name and
    arguments as JSON text) and ``call_id`` (of a tool message: the call it
    answers). Of calls or results with one identifier in a conversation the
    first counts; a later call is ``repeated``. ``status`` is else
    ``answered``, ``unanswered`` (also calls without an identifier) or ``no
    call``. ``errors`` lists what the arguments break of the tool's schema.

    ``record`` is canonical JSON of call and result. Sorted by ``place``, a
    conversation's calls follow the log, but for those that use a later call's
    result; calls that use each other in a circle have a NULL ``place``. The
    number of Spark jobs grows with the longest chain of uses. Conversations
    are never gathered in one task. NULL conversations are one conversation.
    """
    key = F.coalesce(F.col("conversation").cast("string"), F.lit("")).alias("conversation")
    calls = messages.select(key, "turn", F.posexplode("calls").alias("position", "call")).select("conversation", "turn", "position", "call.*")
    calls = calls.select("conversation", F.col("turn").cast("long"), "position", F.col("id").alias("call_id"), "name", "arguments")
    results = messages.where("call_id IS NOT NULL").groupBy(key, "call_id").agg(
        F.min(F.struct(F.col("turn").cast("long").alias("turn"), F.col("text").alias("text"))).alias("answer"))
    firsts = calls.where("call_id IS NOT NULL").groupBy("conversation", "call_id").agg(F.min(F.struct("turn", "position")).alias("first"))
    answered = firsts.join(results, ["conversation", "call_id"], "full")
    linked = calls.join(answered, ["conversation", "call_id"], "left").withColumn(
        "status", F.when(F.col("first") != F.struct("turn", "position"), "repeated").when(F.col("answer").isNull(), "unanswered").otherwise("answered"))
    linked = linked.withColumn("answer", F.when(F.col("status") == "answered", F.col("answer"))).drop("first")
    alone = answered.where("first IS NULL").select(
        "conversation", "call_id", F.col("answer.turn").alias("turn"), F.lit(0).alias("position"), F.lit(None).cast("string").alias("name"),
        F.lit(None).cast("string").alias("arguments"), "answer", F.lit("no call").alias("status"))
    rows = linked.unionByName(alone).select("*", F.col("answer.turn").alias("result_turn"), F.col("answer.text").alias("result")).drop("answer")
    checked = stored(rows.mapInArrow(_checked(schemas), LINKED).withColumn("row_no", F.monotonically_increasing_id()), "tool-calls")
    return _placed(checked).drop("row_no")


def _placed(calls: DataFrame) -> DataFrame:
    """Add ``place``: after whatever a call uses, else as in the log."""
    counted = calls.where("status != 'repeated'")
    named = counted.select("conversation", F.col("call_id").alias("used"), F.col("row_no").alias("used_row"))
    waiting = stored(counted.select("conversation", "row_no", "turn", F.explode("uses").alias("used")).join(named, ["conversation", "used"])
                     .select("row_no", "turn", "used_row"), "uses")
    users = waiting.select("row_no").distinct()
    found = counted.join(users, "row_no", "left_anti").select("row_no", F.col("turn").alias("after"), F.lit(0).alias("depth"))
    while not waiting.isEmpty():
        ready = waiting.join(found.select(F.col("row_no").alias("used_row"), F.struct("after", "depth").alias("last")), "used_row", "left") \
            .groupBy("row_no").agg(F.first("turn").alias("turn"), F.max("last").alias("last"), F.count_if(F.col("last").isNull()).alias("open")) \
            .where("open = 0")
        new = stored(ready.select("row_no", F.greatest("turn", "last.after").alias("after"),
                                  F.when(F.col("last.after") >= F.col("turn"), F.col("last.depth") + 1).otherwise(0).alias("depth")), "placed")
        if new.isEmpty():
            break
        found = found.unionByName(new)
        waiting = stored(waiting.join(new.select("row_no"), "row_no", "left_anti"), "uses")
    places = found.join(users, "row_no", "left_semi")
    placed = calls.join(places, "row_no", "left").join(users.withColumn("uses_any", F.lit(True)), "row_no", "left")
    own = F.struct(F.coalesce("after", "turn").alias("after"), F.coalesce("depth", F.lit(0)).alias("depth"), "turn", "position")
    circle = F.col("uses_any").isNotNull() & F.col("depth").isNull()
    return placed.withColumn("place", F.when(~circle, own)).drop("after", "depth", "uses_any")
