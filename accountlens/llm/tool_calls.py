"""Convert tool-use conversation logs to canonical JSON, using only built-in DataFrame functions.

Messages have a ``conv_id``, a ``turn``, a ``role`` and a ``text``. For two roles the text is JSON:

* ``tool_call``: ``{"id": ..., "name": ..., "arguments": {...}, "depends_on": [ids]}``. The arguments may also be a
  JSON-encoded string, and ``depends_on`` lists the calls whose results this call needs.
* ``tool``: ``{"call_id": ..., "content": ...}``.

Logs are in arrival order. For training, each result should follow its call, and each call its dependencies.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accountlens.llm.argument_schemas import has_type, find_schema_violations
from accountlens.llm.call_order import CALL_KEY, MAX_LONG, add_dependency_order
from accountlens.operators.joins import skew_join, union_all
from accountlens.operators.running import with_position
from accountlens.operators.skew import find_frequent_keys, split_by_keys
from accountlens.sources.scratch import materialize

CALL_ROLE = "tool_call"
RESULT_ROLE = "tool"
# Sort messages by the earliest turn at which they can occur, then by dependency level, then by log order.
SORT_COLUMNS = ("due", "level", "turn", "call_id", "step", "json")


def format_conversations(
    messages: DataFrame,
    tool_schemas: Mapping[str, Mapping],
    *,
    max_messages: int = 2000,
) -> DataFrame:
    """Return one row per conversation, with its ordered messages as compact ``json`` (sorted keys, no null fields).

    ``tool_schemas`` maps each tool to the JSON Schema of its arguments. Invalid messages are kept and annotated with
    ``errors``. Each row lists all its errors, and ``valid`` is true if there are none. Errors are schema violations or:

    * ``malformed_json`` or ``missing_id``, including for null or empty text; the raw text becomes the content;
    * ``repeated_id`` on every call or result after the first with that ID; IDs are scoped to their conversation;
    * ``unknown_tool``, ``malformed_arguments``, ``unknown_dependency``, ``unanswered_call`` and ``orphan_result``;
    * ``circular_dependency`` on calls in a dependency cycle, and on calls that the cycle delays to the same turn.

    Identical rows are deduplicated. Null turns sort last, ties on turn are broken by content, and a null ``conv_id``
    is treated as a regular conversation. Other columns are ignored. Conversations longer than ``max_messages`` are
    split into multiple rows, numbered by ``part``, so that no task has to hold a long conversation in memory.
    """
    messages_df = messages.select(
        F.struct("conv_id").alias("conversation"),
        F.coalesce(F.col("turn").cast("bigint"), F.lit(MAX_LONG)).alias("turn"),
        "role",
        "text",
    )
    is_tool_message = F.coalesce(
        F.col("role").isin(CALL_ROLE, RESULT_ROLE), F.lit(False)
    )
    chat_df = messages_df.filter(~is_tool_message).select(
        "conversation",
        "turn",
        F.col("turn").alias("due"),
        _to_json(content=F.col("text"), role=F.col("role")),
    )
    entries_df = union_all(
        [
            chat_df,
            _link_calls_and_results(
                _parse_tool_messages(messages_df.filter(is_tool_message), tool_schemas)
            ),
        ]
    ).fillna(0, "level")

    parts_df = _with_parts(
        entries_df,
        find_frequent_keys(messages_df, "conversation", max_messages),
        max_messages,
    )
    entry = F.struct(*SORT_COLUMNS, "role", "errors")
    grouped_df = parts_df.groupBy("conversation", "part").agg(
        F.sort_array(F.collect_set(entry)).alias("entries")
    )
    errors = F.sort_array(
        F.array_distinct(F.flatten(F.array_compact("entries.errors")))
    )
    return grouped_df.select(
        "conversation.conv_id",
        "part",
        F.size("entries").alias("n_messages"),
        F.size(F.filter("entries.role", lambda role: role == CALL_ROLE)).alias(
            "n_calls"
        ),
        errors.alias("errors"),
        (F.size(errors) == 0).alias("valid"),
        F.concat(
            F.lit('{"messages":['), F.array_join("entries.json", ","), F.lit("]}")
        ).alias("json"),
    )


def _to_json(**fields: Column) -> Column:
    record = F.struct(*(fields[name].alias(name) for name in sorted(fields)))
    return F.to_json(record, {"ignoreNullFields": "true"}).alias("json")


def _faults(**conditions: Column) -> Column:
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )


def _parse_tool_messages(
    tool_messages: DataFrame, tool_schemas: Mapping[str, Mapping]
) -> DataFrame:
    """Deduplicate and parse calls and results, adding per-message ``errors`` and a ``linkable`` (joinable by ID) flag."""

    def get_field(name: str, data_type: str = "variant") -> Column:
        return F.try_variant_get("body", f"$.{name}", data_type)

    is_call = F.col("role") == CALL_ROLE
    body = F.col("body")
    parsed_df = tool_messages.distinct().withColumn("body", F.try_parse_json("text"))
    parsed_df = parsed_df.withColumns(
        {
            "call_id": F.when(is_call, get_field("id", "string")).otherwise(
                get_field("call_id", "string")
            ),
            "arrival": F.struct("turn", F.xxhash64("text").alias("hash")),
        }
    )
    first_seen_df = (
        parsed_df.filter(F.col("call_id").isNotNull())
        .groupBy(*CALL_KEY, "role")
        .agg(F.min("arrival").alias("first"))
    )

    raw_args = F.coalesce(get_field("arguments"), F.parse_json(F.lit("{}")))
    decoded_args = F.when(
        has_type(raw_args, "string"), F.try_parse_json(raw_args.try_cast("string"))
    )
    is_parsed_call = is_call & body.isNotNull()
    parsed_df = skew_join(parsed_df, first_seen_df, [*CALL_KEY, "role"]).withColumns(
        {
            "name": F.when(is_call, get_field("name", "string")),
            "arguments": F.when(is_parsed_call, F.coalesce(decoded_args, raw_args)),
            "linkable": F.col("arrival").eqNullSafe(F.col("first")),
        }
    )
    message_errors = _faults(
        malformed_json=body.isNull(),
        missing_id=body.isNotNull() & F.col("call_id").isNull(),
        repeated_id=F.col("call_id").isNotNull() & ~F.col("linkable"),
        unknown_tool=is_parsed_call
        & ~F.coalesce(F.col("name").isin(*tool_schemas), F.lit(False)),
        malformed_arguments=~has_type(F.col("arguments"), "object"),
    )
    schema_errors = (
        F.when(
            F.col("name") == name,
            find_schema_violations(F.col("arguments"), tool_schemas[name]),
        )
        for name in tool_schemas
    )
    dependencies = F.coalesce(
        get_field("depends_on", "array<string>"),
        F.array(get_field("depends_on", "string")),
    )
    return materialize(
        parsed_df.select(
            *CALL_KEY,
            "turn",
            "role",
            "name",
            "linkable",
            "arguments",
            F.when(F.isnull("call_id"), F.col("text").cast("variant"))
            .otherwise(get_field("content"))
            .alias("content"),
            F.when(
                is_call, F.sort_array(F.array_distinct(F.array_compact(dependencies)))
            ).alias("depends_on"),
            F.concat(
                message_errors,
                F.coalesce(*schema_errors, F.array().cast("array<string>")),
            ).alias("errors"),
        )
    )


def _link_calls_and_results(tool_messages: DataFrame) -> DataFrame:
    """Match calls to results and return each message with its ``SORT_COLUMNS``, combined ``errors`` and ``json``."""
    calls, results = (
        tool_messages.filter(F.col("linkable") & (F.col("role") == role))
        for role in (CALL_ROLE, RESULT_ROLE)
    )
    payload = F.struct("role", "arguments", "content", "depends_on", "errors")
    dependency_errors = _faults(
        unknown_dependency=F.col("dangling"),
        circular_dependency=F.col("level") == MAX_LONG,
    )
    ordered_calls = add_dependency_order(calls).withColumn(
        "errors", F.concat("errors", dependency_errors)
    )
    ordered_calls = ordered_calls.select(
        *CALL_KEY, "due", "level", "turn", "name", payload.alias("call")
    )
    result_payloads = results.select(
        *CALL_KEY, F.col("turn").alias("answered"), payload.alias("result")
    )
    # Join keys are now unique on both sides, so the hash tables stay balanced regardless of conversation size.
    joined_df = ordered_calls.join(
        result_payloads.hint("shuffle_hash"), CALL_KEY, "full"
    )

    def append_errors(name: str, **conditions: Column) -> Column:
        return F.col(name).withField(
            "errors", F.concat(F.col(name)["errors"], _faults(**conditions))
        )

    payloads = F.array(
        append_errors("call", unanswered_call=F.isnull("result")),
        append_errors("result", orphan_result=F.isnull("call")),
    )
    joined_df = joined_df.withColumns(
        {name: F.coalesce(name, "answered") for name in ("due", "turn")}
    )
    exploded_df = joined_df.select(
        *CALL_KEY,
        "due",
        "level",
        "turn",
        "name",
        F.posexplode(payloads).alias("step", "side"),
    )
    exploded_df = (
        exploded_df.filter(F.col("side").isNotNull()).select("*", "side.*").drop("side")
    )
    unlinkable_df = tool_messages.filter(~F.col("linkable")).withColumns(
        {"due": F.col("turn"), "step": F.lit(2)}
    )

    base_fields = {
        name: F.col(name)
        for name in ("role", "call_id", "name", "arguments", "content")
    }
    array_fields = {
        name: F.when(F.size(name) > 0, F.col(name)) for name in ("depends_on", "errors")
    }
    return union_all([exploded_df, unlinkable_df]).select(
        "conversation",
        *SORT_COLUMNS[:-1],
        "role",
        "errors",
        _to_json(**base_fields, **array_fields),
    )


def _with_parts(
    entries_df: DataFrame, long_conversations: DataFrame | None, max_messages: int
) -> DataFrame:
    short_df, long_df = split_by_keys(entries_df, long_conversations, "conversation")
    single_part_df = short_df.withColumn("part", F.lit(0).cast("bigint"))
    if long_df is None:
        return single_part_df
    numbered_df = with_position(
        long_df.distinct(), ["conversation"], [F.col(name) for name in SORT_COLUMNS]
    )
    part = F.floor((F.col("position") - 1) / max_messages)
    return single_part_df.unionByName(
        numbered_df.withColumn("part", part).drop("position")
    )
