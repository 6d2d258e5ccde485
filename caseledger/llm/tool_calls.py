"""Convert chat logs to canonical JSON, with each tool call validated and followed by its result.

Input messages have ``conv_id``, ``turn``, ``role`` and ``text``, plus two optional columns:

- ``tool_calls``: the calls made by the message, each with an ``id``, a tool ``name``, JSON
  ``arguments`` and a ``depends_on`` list of call ids;
- ``tool_call_id``: for a message with the role ``tool``, the id of the call that produced its text.

All other columns are ignored. Implemented entirely in Spark SQL.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from caseledger.functions.sql import let, literal, matching_condition_names, struct_of
from caseledger.llm.json_schema import NO_VIOLATIONS, schema_violations
from caseledger.operators.frames import aggregate, with_columns, union_by_name
from caseledger.operators.lookups import lookup
from caseledger.operators.sequences import preceding, scan, sum_before
from caseledger.workspace import materialize

TOOL_CALLS_SCHEMA = "array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>"
ITEMS_PER_PART = 1000

# Sort order within a conversation: a message, then its calls, each followed by its results.
_SORT_COLUMNS = ("turn", "message_hash", "step", "answer_turn", "answer_hash")
_CALL_STRUCT = "struct(conv_id, turn, message_hash, step) AS call"


def link_tool_calls(
    messages_df: DataFrame, tool_schemas: Mapping[str, Mapping]
) -> DataFrame:
    """Validate tool calls and link them to their results.

    Returns one row per message, call and result, with the columns ``conv_id``, ``sort_key``,
    ``kind``, ``json`` and ``problems``. The JSON has sorted keys, no spaces and explicit nulls.
    ``tool_schemas`` maps tool names to the JSON Schemas of their arguments.

    Messages are ordered by turn. Each is followed by its calls in dependency order, with ties in
    listed order, and each result follows its call regardless of where it was logged. A call id can
    be reused once it has a result, as in logs that number each turn's calls from 0.

    No rows are dropped. Instead, ``problems`` lists any ``schema_violations`` and these codes:

    - ``unknown_tool``: the tool is not in ``tool_schemas``.
    - ``bad_json``: the arguments cannot be parsed and are kept as a string.
    - ``cycle``: the call is in or downstream of a dependency cycle, and sorts last.
    - ``unknown_dependency``, ``later_dependency``: a dependency is missing or in a later message.
    - ``repeated_id``: multiple pending calls share an id. Results are linked to the first.
    - ``no_result``, ``several_results``: the call does not have exactly one result.
    - ``early_result``: the result was logged in an earlier turn than its call.
    - ``no_call``: the result has no matching call and stays at its own turn.

    Null call ids never match. Rows with a null ``conv_id`` form one conversation, null turns sort
    first, ties are broken by content hash, and duplicate rows are preserved.
    """
    messages_df = _normalize_messages(messages_df)
    calls_df = materialize(_validate_calls(messages_df, tool_schemas))
    results_df = messages_df.filter("role = 'tool'").selectExpr(
        "*", "struct(conv_id, tool_call_id AS id) AS link"
    )
    owners_df = materialize(_find_link_owners(calls_df, results_df))
    unmet_deps_df = _find_unmet_dependencies(calls_df, owners_df)
    reused_ids_df = owners_df.filter("n_calls > 1 AND n_results > 0").select("link")
    if not reused_ids_df.isEmpty():
        calls_df, results_df = _disambiguate_reused_ids(
            calls_df, results_df, reused_ids_df
        )
        owners_df = materialize(_find_link_owners(calls_df, results_df))
    linked_df = materialize(
        union_by_name(
            [
                _build_call_items(calls_df, owners_df, unmet_deps_df),
                _build_result_items(results_df, owners_df),
            ]
        )
    )
    items_df = union_by_name(
        [_build_message_items(messages_df.filter("NOT role <=> 'tool'")), linked_df]
    )
    return items_df.selectExpr(
        "conv_id", f"{struct_of(_SORT_COLUMNS)} sort_key", "kind", "json", "problems"
    )


def format_conversations(
    items_df: DataFrame, items_per_part: int = ITEMS_PER_PART
) -> DataFrame:
    """Aggregate linked items into a ``json`` array, counts and distinct problems per conversation.

    Conversations longer than ``items_per_part`` are split into multiple rows, numbered by ``part``.
    Only these need per-item row numbers, so the text of all others is shuffled just once.
    """
    items_df = with_columns(items_df, conversation="struct(conv_id)")
    counts_df = aggregate(items_df, ["conversation"], n="count(*)")
    oversized_df = materialize(counts_df.filter(f"n > {items_per_part}").drop("n"))
    join_oversized = partial(
        lookup, items_df, oversized_df, ["conversation"], spread_by="sort_key"
    )
    parts_df = with_columns(join_oversized(how="anti"), part="0L")
    if not oversized_df.isEmpty():
        scan_columns = {"position": sum_before("1L")}
        numbered_df = scan(
            materialize(join_oversized(how="semi")),
            ["conv_id"],
            ["sort_key"],
            scan_columns,
        )
        parts_df = union_by_name(
            [parts_df, with_columns(numbered_df, part=f"position DIV {items_per_part}")]
        )
    sorted_json = "sort_array(collect_list(struct(sort_key, json))).json"
    return aggregate(
        parts_df,
        ["conv_id", "part"],
        n_items="count(*)",
        n_calls="count_if(kind = 'call')",
        problems="sort_array(array_distinct(flatten(collect_set(problems))))",
        json=f"concat('[', array_join({sorted_json}, ','), ']')",
    )


def _normalize_messages(messages_df: DataFrame) -> DataFrame:
    optional_columns = {"tool_calls": TOOL_CALLS_SCHEMA, "tool_call_id": "string"}
    typed_df = messages_df.selectExpr(
        "conv_id",
        "bigint(turn)",
        "string(role)",
        "string(text)",
        *(
            n if n in messages_df.columns else f"CAST(NULL AS {t}) AS {n}"
            for n, t in optional_columns.items()
        ),
    )
    return with_columns(
        typed_df, message_hash="xxhash64(role, text, tool_calls, tool_call_id)"
    )


def _dependency_depths(calls: str) -> str:
    """Build a SQL expression for the dependency depth of each call in a message.

    Uses Kahn's algorithm: each pass resolves the calls with no unresolved dependencies, and a
    call's depth is the pass that resolves it. The depth is null if a cycle blocks the call.
    """
    indices = f"transform(_wanted, _id -> int(array_position({calls}.id, _id)) - 1)"
    dependencies = (
        f"transform({calls}.depends_on, _wanted -> filter({indices}, j -> j >= 0))"
    )
    is_blocked = "exists(_needs[i], j -> _known[j] IS NULL)"
    next_depths = f"transform(_known, (_depth, i) -> coalesce(_depth, IF({is_blocked}, NULL, _pass)))"
    has_converged = "_pass > 0 AND NOT array_max(_known) <=> _pass - 1"
    depths = (
        f"aggregate(sequence(0, size({calls}) - 1), array_repeat(int(NULL), size({calls})), "
        f"(_known, _pass) -> IF({has_converged}, _known, {next_depths}))"
    )
    return let(depths, _needs=dependencies)


def _validate_calls(
    messages_df: DataFrame, tool_schemas: Mapping[str, Mapping]
) -> DataFrame:
    """Return one row per call, with its ``step`` in the message and problems found before linking."""
    entry = "struct(_depth IS NULL AS is_cyclic, _depth AS depth, i AS n, tool_calls[i] AS call)"
    sorted_calls = f"sort_array(transform({_dependency_depths('tool_calls')}, (_depth, i) -> {entry}))"
    calls_df = (
        messages_df.filter("size(tool_calls) > 0")
        .selectExpr(
            "conv_id",
            "turn",
            "message_hash",
            f"posexplode({sorted_calls}) AS (step, entry)",
        )
        .selectExpr(
            "*", "entry.call.*", "try_parse_json(entry.call.arguments) AS parsed"
        )
    )
    when_clauses = "".join(
        f"WHEN name = {literal(name)} THEN {schema_violations(schema, 'parsed')} "
        for name, schema in tool_schemas.items()
    )
    errors = f"""CASE WHEN parsed IS NULL THEN array('bad_json')
        {when_clauses} ELSE array('unknown_tool') END"""
    fields = {"call_id": "id", "name": "name", "type": "'call'"}
    raw_json = _json_object(arguments="arguments", **fields)
    parsed_json = _json_object(arguments="parsed", **fields)
    return calls_df.selectExpr(
        "conv_id",
        "turn",
        "message_hash",
        "step",
        "struct(conv_id, id) AS link",
        "depends_on",
        f"IF(parsed IS NULL, {raw_json}, {parsed_json}) AS json",
        f"concat({errors}, {matching_condition_names({'cycle': 'entry.is_cyclic'})}) AS problems",
    )


def _find_link_owners(calls_df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Return the first call (``owner``) and call and result counts for each ``link`` with a call."""
    call_keys_df = calls_df.selectExpr(
        "link", "struct(turn, message_hash, step) AS call"
    )
    return aggregate(
        union_by_name([call_keys_df, results_df.select("link")]).filter(
            "link.id IS NOT NULL"
        ),
        ["link"],
        owner="min(call)",
        n_calls="count(call)",
        n_results="count_if(call IS NULL)",
    ).filter("n_calls > 0")


def _disambiguate_reused_ids(
    calls_df: DataFrame, results_df: DataFrame, reused_ids_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add an occurrence index to the ``link`` join key of calls and results to separate reused ids.

    The index increments at each call that directly follows a result, except the id's first call.
    """
    calls_df = with_columns(
        calls_df, place="struct(turn, false AS is_result, message_hash)"
    )
    results_df = with_columns(
        results_df, place="struct(turn, true AS is_result, message_hash)"
    )
    events_df = union_by_name(
        df.select("link", "place") for df in (calls_df, results_df)
    )
    events_df = materialize(
        lookup(
            events_df, reused_ids_df, ["link"], spread_by="place", how="semi"
        ).distinct()
    )
    scan_columns = {
        "follows_result": preceding("place.is_result"),
        "earlier_calls": sum_before("bigint(NOT place.is_result)"),
    }
    reuse_flag = (
        "IF(NOT place.is_result AND follows_result AND earlier_calls > 0, 1L, 0L)"
    )
    numbered_df = scan(
        events_df, ["link"], ["place"], scan_columns, {"begun": sum_before(reuse_flag)}
    )
    occurrences_df = materialize(
        numbered_df.selectExpr("link", "place", f"begun + {reuse_flag} AS nth")
    )

    def add_occurrence_index(df: DataFrame) -> DataFrame:
        joined_df = df.join(occurrences_df, ["link", "place"], "left")
        return with_columns(
            joined_df, link="struct(link.conv_id, link.id, coalesce(nth, 0) AS nth)"
        )

    return add_occurrence_index(calls_df), add_occurrence_index(results_df)


def _with_owner(df: DataFrame, owners_df: DataFrame) -> DataFrame:
    """Hash join to owners on call id. The build side has one row per id, even for frequent ids."""
    return lookup(df, owners_df, ["link"], spread_by="turn, message_hash", hashed=True)


def _build_message_items(messages_df: DataFrame) -> DataFrame:
    json_expr = _json_object(content="text", role="role", type="'message'")
    items_df = with_columns(
        messages_df, kind="'message'", json=json_expr, problems=NO_VIOLATIONS
    )
    return items_df.select(
        "conv_id", "turn", "message_hash", "kind", "json", "problems"
    )


def _find_unmet_dependencies(calls_df: DataFrame, owners_df: DataFrame) -> DataFrame:
    """Return each ``call`` with a dependency that is unknown or first appears in a later message."""
    deps_df = calls_df.selectExpr(
        _CALL_STRUCT, "turn", "message_hash", "explode(depends_on) AS id"
    )
    deps_df = _with_owner(
        with_columns(deps_df, link="struct(call.conv_id, id)"), owners_df
    )
    return aggregate(
        deps_df.filter(
            "owner IS NULL OR (owner.turn, owner.message_hash) > (turn, message_hash)"
        ),
        ["call"],
        needs_unknown="bool_or(owner IS NULL)",
        needs_later="bool_or(owner IS NOT NULL)",
    )


def _build_call_items(
    calls_df: DataFrame, owners_df: DataFrame, unmet_deps_df: DataFrame
) -> DataFrame:
    checks = {
        "unknown_dependency": "needs_unknown",
        "later_dependency": "needs_later",
        "repeated_id": "n_calls > 1",
        "no_result": "n_results = 0 OR NOT owner <=> (turn, message_hash, step)",
        "several_results": "n_results > 1 AND owner = (turn, message_hash, step)",
    }
    linked_df = _with_owner(
        calls_df.selectExpr("*", _CALL_STRUCT).join(unmet_deps_df, "call", "left"),
        owners_df,
    )
    items_df = with_columns(
        linked_df,
        kind="'call'",
        problems=f"concat(problems, {matching_condition_names(checks)})",
    )
    return items_df.select(
        "conv_id", "turn", "message_hash", "step", "kind", "json", "problems"
    )


def _build_result_items(results_df: DataFrame, owners_df: DataFrame) -> DataFrame:
    checks = {
        "no_call": "owner IS NULL",
        "early_result": "struct(turn) < struct(owner.turn)",
    }
    return _with_owner(results_df, owners_df).selectExpr(
        "conv_id",
        "IF(owner IS NULL, turn, owner.turn) AS turn",
        "coalesce(owner.message_hash, message_hash) AS message_hash",
        "owner.step",
        "turn AS answer_turn",
        "message_hash AS answer_hash",
        "'result' AS kind",
        _json_object(call_id="tool_call_id", content="text", type="'result'")
        + " AS json",
        f"{matching_condition_names(checks)} AS problems",
    )


def _json_object(**fields: str) -> str:
    """Build a SQL expression for a JSON object with sorted keys and explicit nulls.

    Variant values already store their keys in sorted order.
    """
    pairs = ", ".join(f"'{name}', {value}" for name, value in sorted(fields.items()))
    return f"to_json(named_struct({pairs}), map('ignoreNullFields', 'false'))"
