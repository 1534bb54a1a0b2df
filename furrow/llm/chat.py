"""Link tool calls to their results and serialise conversations as canonical JSON.

Each message is a row with `conv_id`, `turn`, `role` and `text`. The optional `tool_calls` column is a JSON array of
objects with `id`, `name`, `arguments` and, optionally, the ids of prerequisite calls in `depends_on`. The name and
arguments may be nested under `function`, and the arguments may be a JSON-encoded string. A message with the role `tool`
is the result of the call referenced by its `tool_call_id`. Tables without these two columns hold plain conversations.

Messages are ordered by turn. Each message is followed by its calls in topological order, and each result directly
follows its call, regardless of when it was logged.
"""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.llm.expressions import evaluate_once, optional_column
from furrow.llm.json_schema import find_violations
from furrow.scaling.groups import running_sum, split_groups_by_size
from furrow.scaling.joins import join_on_keys, union_by_name
from furrow.scaling.scratch import materialize_as_parquet

MAX_MESSAGES_PER_PART = 1_000

_CALL_KEYS = ["conv_id", "call_id"]
_POSITION_COLUMNS = ("turn", "tie", "step")
_SORT_COLUMNS = (*_POSITION_COLUMNS, "is_result", "json")
_ROLES_DESCENDING = ["assistant", "user", "system"]
_MAX_TURN = 2**63 - 1


def format_conversations(
    messages: DataFrame,
    tool_schemas: Mapping[str, Mapping[str, Any]],
    part_messages: int = MAX_MESSAGES_PER_PART,
) -> DataFrame:
    """Return one row per conversation with `conv_id`, `part`, `json`, `n_messages`, `n_calls` and sorted `problems`.

    `tool_schemas` maps each tool name to the JSON Schema of its arguments. `json` holds the messages as compact JSON
    with recursively sorted keys. Conversations longer than `part_messages` are split into parts, numbered from 0.

    Invalid records are flagged, never dropped. Each problem has a `call_id` and one of these codes: `malformed_calls`,
    `unknown_tool`, `malformed_arguments`, `invalid_arguments` with the violated rule, `dependency_cycle` (such calls
    sort last in their message), `unknown_dependency`, `duplicate_call_id`, `missing_result`, `duplicate_result` and
    `orphan_result`. A result that does not match exactly one call keeps its own turn.

    Identical rows are deduplicated. Rows with a null `conv_id` form one conversation. Null turns sort last, and null
    roles and texts are preserved. Within a turn, messages sort by role (system, user, assistant, others), then by hash.
    Texts are never truncated, extra columns are ignored, and empty input produces empty output.
    """
    parsed = _parse_messages(messages)
    is_result = F.col("role").eqNullSafe("tool")
    calls = materialize_as_parquet(_explode_ordered_calls(parsed))
    results = parsed.filter(is_result)
    links = materialize_as_parquet(_join_calls_to_results(calls, results)).hint(
        "shuffle_hash"
    )
    entries = union_by_name(
        [
            _build_message_entries(parsed.filter(~is_result)),
            _build_call_entries(
                join_on_keys(calls, links, _CALL_KEYS, "left"), tool_schemas
            ),
            _build_result_entries(join_on_keys(results, links, _CALL_KEYS, "left")),
        ]
    )

    sizing_keys = parsed.select("conv_id").union(calls.select("conv_id"))
    ordered = (
        split_groups_by_size(entries, ["conv_id"], sized_by=sizing_keys)
        .distinct()
        .ordered_by(*_SORT_COLUMNS)
    )
    numbered = ordered.with_running({"position": running_sum(F.lit(1))}).rows()
    sorted_json = F.sort_array(F.collect_list(F.struct("position", "json")))["json"]
    return numbered.groupBy(
        "conv_id", F.floor((F.col("position") - 1) / part_messages).alias("part")
    ).agg(
        F.concat(
            F.lit('{"messages":['), F.array_join(sorted_json, ","), F.lit("]}")
        ).alias("json"),
        F.count("*").alias("n_messages"),
        F.count_if((F.col("step") > 0) & ~F.col("is_result")).alias("n_calls"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("problems")))).alias(
            "problems"
        ),
    )


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Add sort keys to the messages and parse `tool_calls` into `calls`."""
    role = F.col("role").cast("string")
    text = F.col("text").cast("string")
    tool_calls = F.nullif(
        F.trim(optional_column(messages, "tool_calls", "string")), F.lit("")
    )
    role_rank = -F.coalesce(F.array_position(F.lit(_ROLES_DESCENDING), role), F.lit(0))
    return messages.select(
        "conv_id",
        F.coalesce(F.col("turn").cast("long"), F.lit(_MAX_TURN)).alias("turn"),
        F.array(role_rank, F.xxhash64(role, text, tool_calls)).alias("tie"),
        F.lit(0).cast("long").alias("step"),
        role,
        text,
        tool_calls.alias("tool_calls"),
        F.try_variant_get(F.try_parse_json(tool_calls), "$", "array<variant>").alias(
            "calls"
        ),
        optional_column(messages, "tool_call_id", "string").alias("call_id"),
    )


def _parse_call(call: Column) -> Column:
    def get_field(name: str, data_type: str) -> Column:
        return F.coalesce(
            *(
                F.try_variant_get(call, f"{parent}.{name}", data_type)
                for parent in ("$", "$.function")
            )
        )

    dependencies = F.sort_array(
        F.array_distinct(F.array_compact(get_field("depends_on", "array<string>")))
    )
    return F.struct(
        get_field("id", "string").alias("call_id"),
        get_field("name", "string").alias("name"),
        F.coalesce(get_field("arguments", "string"), F.lit("{}")).alias("arguments"),
        F.coalesce(dependencies, F.array()).alias("depends_on"),
    )


def _topological_order(calls: Column) -> Column:
    """Return the indexes of a message's calls in topological order, using Kahn's algorithm.

    Each pass appends all calls with no pending dependencies. Calls in or downstream of a cycle are omitted.
    """
    indexes = F.transform(calls, lambda _, index: index)

    def find_ready(pending: Column) -> Column:
        pending_ids = F.array_compact(
            F.transform(pending, lambda index: calls[index]["call_id"])
        )
        return evaluate_once(
            pending_ids,
            lambda ids: F.filter(
                pending, lambda i: ~F.arrays_overlap(calls[i]["depends_on"], ids)
            ),
        )

    def append_ready(acc: Column, _: Column) -> Column:
        return F.concat(acc, evaluate_once(F.array_except(indexes, acc), find_ready))

    return F.aggregate(indexes, F.array().cast("array<int>"), append_ready)


def _explode_ordered_calls(messages: DataFrame) -> DataFrame:
    """Explode to one row per call, with its `step` in the message and any dependencies `outside` that message."""

    def add_steps(calls: Column) -> Column:
        def annotate_call(call: Column, index: Column, order: Column) -> Column:
            step = F.nullif(F.array_position(order, index), F.lit(0))
            return (
                call.withField("step", F.coalesce(step, F.size(calls) + index + 1))
                .withField("is_cyclic", step.isNull())
                .withField(
                    "outside", F.array_except(call["depends_on"], calls["call_id"])
                )
            )

        order_expr = _topological_order(calls)
        return evaluate_once(
            order_expr,
            lambda order: F.transform(
                calls, lambda call, index: annotate_call(call, index, order)
            ),
        )

    calls = evaluate_once(F.transform("calls", _parse_call), add_steps)
    return messages.filter("tool_calls IS NOT NULL").select(
        "conv_id", "turn", "tie", F.inline(calls)
    )


def _join_calls_to_results(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Return one row per call id with its `call` and validation flags. Both sides are aggregated before the join."""

    def has_multiple_values(*columns: str) -> Column:
        return F.min(F.xxhash64(*columns)) != F.max(F.xxhash64(*columns))

    calls = calls.dropna(subset=["call_id"])
    first_call = F.min(F.struct(*_POSITION_COLUMNS, "name"))
    calls_by_id = materialize_as_parquet(
        calls.groupBy(*_CALL_KEYS).agg(
            first_call.alias("call"),
            has_multiple_values(*_POSITION_COLUMNS).alias("is_reused"),
        )
    )
    results_by_id = results.groupBy(*_CALL_KEYS).agg(
        has_multiple_values("turn", "text").alias("is_answered_twice")
    )

    dependencies = calls.selectExpr(
        "conv_id", "turn", "call_id AS waiting_id", "explode(outside) AS call_id"
    )
    unresolved = join_on_keys(
        dependencies, calls_by_id.hint("shuffle_hash"), _CALL_KEYS, "left"
    ).filter("call IS NULL OR call.turn >= turn")
    blocked_calls = unresolved.selectExpr(
        "conv_id", "waiting_id AS call_id", "true AS is_stranded"
    ).distinct()

    links = join_on_keys(
        calls_by_id, results_by_id.hint("shuffle_hash"), _CALL_KEYS, "left"
    )
    return join_on_keys(links, blocked_calls.hint("shuffle_hash"), _CALL_KEYS, "left")


def _build_entries(
    df: DataFrame,
    fields: Mapping[str, Column],
    problems: Column,
    is_result: bool = False,
) -> DataFrame:
    """Project rows to the common entry schema: sort keys, `fields` as a JSON object with sorted keys, and problems."""
    json = F.to_json(
        F.struct(*(fields[name].alias(name) for name in sorted(fields))),
        {"ignoreNullFields": "false"},
    )
    problem_structs = F.transform(
        F.array_compact(problems),
        lambda problem: F.struct("call_id", problem.alias("problem")),
    )
    return df.select(
        "conv_id",
        *_POSITION_COLUMNS,
        F.lit(is_result).alias("is_result"),
        json.alias("json"),
        problem_structs.alias("problems"),
    )


def _build_message_entries(messages: DataFrame) -> DataFrame:
    """Build message entries. A message with only tool calls is skipped, as its call entries represent it."""
    content_messages = messages.filter(
        "text IS NOT NULL OR coalesce(array_size(calls), 0) = 0"
    )
    is_malformed = (F.col("tool_calls") != "null") & F.col("calls").isNull()
    problems = F.array(F.when(is_malformed, "malformed_calls"))
    return _build_entries(
        content_messages, {"content": F.col("text"), "role": F.col("role")}, problems
    )


def _build_call_entries(
    calls: DataFrame, tool_schemas: Mapping[str, Mapping[str, Any]]
) -> DataFrame:
    calls = calls.withColumn("parsed", F.try_parse_json("arguments"))
    parsed_args = F.col("parsed")
    violations = F.coalesce(
        *(
            F.when(F.col("name") == name, find_violations(parsed_args, schema))
            for name, schema in tool_schemas.items()
        ),
        F.array().cast("array<string>"),
    )
    problems = F.array(
        F.when(
            ~F.coalesce(F.col("name").isin(*tool_schemas), F.lit(False)), "unknown_tool"
        ),
        F.when(parsed_args.isNull(), "malformed_arguments"),
        F.when(F.col("is_cyclic"), "dependency_cycle"),
        F.when(F.col("is_stranded"), "unknown_dependency"),
        F.when(F.col("is_reused"), "duplicate_call_id"),
        F.when(F.col("is_answered_twice").isNull(), "missing_result"),
        F.when(F.col("is_answered_twice"), "duplicate_result"),
    )
    fields = {
        "arguments": F.coalesce(parsed_args, F.col("arguments").cast("variant")),
        "depends_on": F.col("depends_on"),
        "id": F.col("call_id"),
        "name": F.col("name"),
        "role": F.lit("tool_call"),
    }
    argument_problems = F.transform(
        violations, lambda rule: F.concat(F.lit("invalid_arguments "), rule)
    )
    return _build_entries(calls, fields, F.concat(problems, argument_problems))


def _build_result_entries(results: DataFrame) -> DataFrame:
    """Build result entries at their call's position. JSON objects and arrays in `text` are embedded canonically."""
    is_linked = F.col("is_reused").eqNullSafe(False)
    position_cols = {
        name: F.when(is_linked, F.col("call")[name]).otherwise(F.col(name))
        for name in _POSITION_COLUMNS
    }
    parsed_content = F.when(F.col("text").rlike(r"^\s*[\[{]"), F.try_parse_json("text"))
    fields = {
        "content": F.coalesce(parsed_content, F.col("text").cast("variant")),
        "id": F.col("call_id"),
        "name": F.when(is_linked, F.col("call.name")),
        "role": F.lit("tool"),
    }
    problems = F.array(F.when(F.col("call").isNull(), "orphan_result"))
    return _build_entries(
        results.withColumns(position_cols), fields, problems, is_result=True
    )
