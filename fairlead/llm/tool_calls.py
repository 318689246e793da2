"""Convert chat logs with tool calls into ordered, validated, canonical training transcripts.

A log has one row per message: ``conv_id``, ``turn``, ``role`` and ``text``. An assistant message
may include ``tool_calls``, an array of ``id``, ``name``, ``arguments`` (JSON text) and
``depends_on`` (the ids of calls whose results it needs). A result is a message with a
``tool_call_id``, and may have been logged at any turn.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_position,
    array_prepend,
    array_repeat,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    flatten,
    forall,
    isnotnull,
    isnull,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zip_with,
)

from fairlead.llm.documents import bind
from fairlead.llm.json_schema import Schema, parse_json_variant, find_schema_violations
from fairlead.storage.folders import checkpoint

TOOL_CALLS_SCHEMA = "array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>"

# Long conversations are split into segments of this many turns, which are numbered in parallel.
TURNS_PER_SEGMENT = 1024

# Sentinels for a null turn and for the depth of a call that can't be topologically sorted.
_MISSING_TURN = 2**63 - 1
_UNRESOLVED_DEPTH = 2**31 - 1

_EVENT_KEY = ["conversation", "place"]


def link_tool_calls(
    messages: DataFrame, tool_schemas: Mapping[str, Schema]
) -> DataFrame:
    """Return one row per message, call and result, numbered in dependency order.

    Messages are ordered by turn. Calls come after their message and after the calls they depend
    on, and each result directly follows its call. Invalid events are kept and flagged with:

    - ``unknown_tool``, ``malformed_arguments`` or a violation of the tool's schema
    - ``missing_result``, and ``repeated_call_id`` for every call that reuses an earlier call's id
    - ``unknown_dependency``, and ``cyclic_dependency`` when no valid order exists: the call is in
      a cycle, is downstream of one in the same message, or depends on a call in a later message
    - ``orphan_result`` and ``repeated_result``, which stay at their original turn

    Duplicate rows are removed. Rows with a null ``conv_id`` form one conversation, null turns sort
    last, and ties within a turn are broken by hash. A null role becomes ``unknown`` and null text
    becomes empty. The two tool columns are optional, extra columns are ignored, and empty input
    produces empty output.

    Args:
        messages: Scanned twice: once for the ids, which drive all linking and ordering, and once
            for the text, so that the text is shuffled only once.
        tool_schemas: The JSON Schema of each tool's arguments.

    Returns:
        ``conv_id``, zero-based ``position``, ``kind`` (``message``, ``call`` or ``result``),
        ``call_id``, ``faults`` and the event's canonical ``json``.
    """
    events = _explode_events(messages)
    event_metadata = checkpoint(
        events.select(*_EVENT_KEY, "kind", "call_id", "depends_on").distinct()
    )
    payloads = _serialize_and_validate_events(events, tool_schemas).dropDuplicates(
        _EVENT_KEY
    )
    return payloads.join(
        _number_events(checkpoint(_match_calls_to_results(event_metadata))), _EVENT_KEY
    ).select(
        *("conversation.conv_id", "position", "kind", "call_id"),
        concat("argument_faults", "link_faults").alias("faults"),
        "json",
    )


def build_transcripts(events: DataFrame, part_events: int = 512) -> DataFrame:
    """Aggregate the output of ``link_tool_calls`` into one canonical JSON array per conversation.

    Conversations with more than ``part_events`` events are split across rows to bound row size.

    Returns:
        ``conv_id``, zero-based ``part``, ``n_events``, ``n_calls``, distinct ``faults`` and
        ``json``.
    """
    ordered_json = sort_array(collect_list(struct("position", "json")))["json"]
    return events.groupBy(
        "conv_id", expr(f"position DIV {part_events}").alias("part")
    ).agg(
        count("*").alias("n_events"),
        count_if(col("kind") == "call").alias("n_calls"),
        sort_array(array_distinct(flatten(collect_list("faults")))).alias("faults"),
        concat(lit("["), array_join(ordered_json, ","), lit("]")).alias("json"),
    )


def _explode_events(messages: DataFrame) -> DataFrame:
    """Return one row per message and per call, with its original log position in ``place``."""
    existing_columns = {name.lower() for name in messages.columns}
    optional_columns = {"tool_calls": TOOL_CALLS_SCHEMA, "tool_call_id": "string"}
    normalized = messages.withColumns(
        {
            name: lit(None).cast(dtype)
            for name, dtype in optional_columns.items()
            if name not in existing_columns
        }
    ).select(
        struct("conv_id").alias("conversation"),
        coalesce(col("turn").cast("long"), lit(_MISSING_TURN)).alias("turn"),
        coalesce("role", lit("unknown")).alias("role"),
        coalesce("text", lit("")).alias("content"),
        coalesce("tool_calls", array()).alias("calls"),
        "tool_call_id",
    )
    calls_with_depth = arrays_zip(
        col("calls").alias("call"), _dependency_depths(col("calls")).alias("depth")
    )
    message_hash = xxhash64("role", "content", to_json(struct("calls", "tool_call_id")))
    return (
        normalized.withColumn("lot", message_hash)
        .select(
            "*",
            posexplode(array_prepend(calls_with_depth, None)).alias("index", "part"),
        )
        .filter(
            "index > 0 OR content != '' OR size(calls) = 0 OR tool_call_id IS NOT NULL"
        )
        .selectExpr(
            *(
                "conversation",
                "role",
                "content",
                "part.call.name",
                "part.call.arguments",
            ),
            f"struct(turn, lot, IF(index = 0, -1, nvl(part.depth, {_UNRESOLVED_DEPTH})) depth, index) place",
            "IF(index > 0, 'call', IF(tool_call_id IS NULL, 'message', 'result')) AS kind",
            "IF(index > 0, part.call.id, tool_call_id) AS call_id",
            "array_compact(part.call.depends_on) AS depends_on",
        )
    )


def _serialize_and_validate_events(
    events: DataFrame, tool_schemas: Mapping[str, Schema]
) -> DataFrame:
    """Compute each event's ``json`` and ``argument_faults``. Malformed arguments stay a string."""
    violations = array(lit("unknown_tool"))
    for tool, schema in tool_schemas.items():
        violations = when(
            col("name") == tool, find_schema_violations(col("value"), schema)
        ).otherwise(violations)
    faults = concat(
        _failed_check_names(malformed_arguments="value IS NULL"), violations
    )
    call_sql = "struct(nvl(value, CAST(arguments AS VARIANT)) AS arguments, call_id AS id, name)"
    fields_by_kind = {
        "message": "content, role",
        "call": f"'assistant' AS role, {call_sql} AS tool_call",
        "result": "content, 'tool' AS role, call_id AS tool_call_id",
    }
    kind = col("kind")
    json_options = {"ignoreNullFields": "false"}
    json_exprs = (
        when(kind == name, to_json(expr(f"struct({sorted_fields})"), json_options))
        for name, sorted_fields in fields_by_kind.items()
    )
    return events.withColumn("value", parse_json_variant(col("arguments"))).select(
        *_EVENT_KEY,
        when(kind == "call", faults)
        .otherwise(_failed_check_names())
        .alias("argument_faults"),
        coalesce(*json_exprs).alias("json"),
    )


def _match_calls_to_results(event_metadata: DataFrame) -> DataFrame:
    """Compute ``link_faults`` and an ``order`` key that sorts each result right after its call."""
    events = event_metadata.withColumn("link", _call_join_key("call_id"))
    calls, results = (
        events.filter(f"kind = '{kind}' AND call_id IS NOT NULL")
        .groupBy("link")
        .agg(F.min("place").alias(f"first_{kind}"))
        for kind in ("call", "result")
    )
    call_result_pairs = checkpoint(
        calls.join(results.hint("shuffle_hash"), "link", "full")
    )
    is_forward_reference = expr(
        "(first_call.turn, first_call.lot) > (place.turn, place.lot)"
    )
    dependency_flags = (
        event_metadata.select(*_EVENT_KEY, explode("depends_on").alias("needed"))
        .withColumn("link", _call_join_key("needed"))
        .join(call_result_pairs, "link", "left")
        .groupBy(*_EVENT_KEY)
        .agg(
            expr("bool_or(first_call IS NULL) AS needs_unknown"),
            bool_or(is_forward_reference).alias("needs_later"),
        )
    )
    faults = _failed_check_names(
        cyclic_dependency=f"place.depth = {_UNRESOLVED_DEPTH} OR needs_later",
        missing_result="kind = 'call' AND first_result IS NULL",
        repeated_call_id="kind = 'call' AND place != first_call",
        unknown_dependency="needs_unknown",
        orphan_result="kind = 'result' AND first_call IS NULL",
        repeated_result="kind = 'result' AND place != first_result",
    )
    anchor_sql = "IF(place = first_result, nvl(first_call, place), place)"
    return (
        events.join(dependency_flags, _EVENT_KEY, "left")
        .join(call_result_pairs, "link", "left")
        .select(
            *(*_EVENT_KEY, "kind", "call_id"),
            faults.alias("link_faults"),
            expr(
                f"struct({anchor_sql} AS anchor, kind = 'result' AS follows) AS order"
            ),
        )
    )


def _call_join_key(call_id_col: str) -> Column:
    """Build the join key for calls and results. Null ids are salted with a hash of ``place``."""
    null_salt = when(isnull(call_id_col), xxhash64("place"))
    return struct(
        "conversation.conv_id", col(call_id_col).alias("id"), null_salt.alias("own")
    )


def _dependency_depths(calls: Column) -> Column:
    """Compute the length of each call's longest dependency chain using Kahn's algorithm.

    The depth is null for calls in or downstream of a cycle. Dependencies on calls in other
    messages are ignored here, because message order already handles them.
    """

    def resolve_dependencies(call_ids: Column) -> Column:
        def find_dependency_indices(call: Column) -> Column:
            dependency_ids = coalesce(call["depends_on"], array())
            indices = transform(
                dependency_ids,
                lambda call_id: array_position(call_ids, call_id).cast("int") - 1,
            )
            return F.filter(indices, lambda index: index >= 0)

        return transform(calls, find_dependency_indices)

    def compute_depths(dependencies: Column) -> Column:
        def assign_layer(depths: Column, layer: Column) -> Column:
            def resolve_depth(
                current_depth: Column, dependency_indices: Column
            ) -> Column:
                is_ready = forall(
                    dependency_indices, lambda index: isnotnull(depths[index])
                )
                return coalesce(current_depth, when(is_ready, layer))

            made_progress = (layer == 0) | array_contains(depths, layer - 1)
            return when(
                made_progress, zip_with(depths, dependencies, resolve_depth)
            ).otherwise(depths)

        initial_depths = array_repeat(lit(None).cast("int"), size(dependencies))
        return aggregate(
            sequence(lit(0), size(dependencies) - 1), initial_depths, assign_layer
        )

    return bind(bind(calls["id"], resolve_dependencies), compute_depths)


def _failed_check_names(**conditions: str) -> Column:
    """Return an array of the names whose SQL failure condition is true."""
    name_exprs = (when(expr(condition), name) for name, condition in conditions.items())
    return array_compact(array(*name_exprs).cast("array<string>"))


def _number_events(events: DataFrame) -> DataFrame:
    """Add each event's ``position`` in its conversation: segment offset plus index in segment."""
    segment_key = ["conversation", "stretch"]
    # Messages with a null turn are sorted by their hash (``lot``), so segment them by its top bits.
    hash_bucket_sql = (
        f"IF(order.anchor.turn = {_MISSING_TURN}, shiftright(order.anchor.lot, 54), 0)"
    )
    events = events.selectExpr(
        "*",
        f"(order.anchor.turn DIV {TURNS_PER_SEGMENT}, {hash_bucket_sql}) AS stretch",
    )
    running_count = F.sum("count").over(
        Window.partitionBy("conversation").orderBy("stretch")
    )
    offsets = (
        events.groupBy(*segment_key)
        .count()
        .withColumn("earlier", running_count - col("count"))
    )
    index_in_segment = (
        row_number().over(Window.partitionBy(*segment_key).orderBy("order")) - 1
    )
    return events.join(offsets, segment_key).withColumn(
        "position", col("earlier") + index_in_segment
    )
