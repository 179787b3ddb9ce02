"""Formats chats with tool use for training: links calls and results, orders and checks them, and writes JSON.

The result has a row for each message, call and result, so no task ever holds a whole conversation. Linking and ordering
work on an outline without the texts, which are shuffled once, at the end. Executors run only built-in functions.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    explode,
    expr,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)

from clickcast.distributed.frames import union_all
from clickcast.distributed.joins import Salting
from clickcast.distributed.ordering import add_row_numbers
from clickcast.distributed.workspace import ScratchDir
from clickcast.llm.frames import attach, settle
from clickcast.llm.json_values import parse_json_strict, find_schema_violations

TOOL_CALLS_TYPE = "array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>"

# Kahn's algorithm within one message: in round n, the calls whose dependencies all have a layer get layer n.
_LAYERS_SQL = """
    aggregate(
        sequence(1, size(needs)),
        transform(needs, own -> CAST(NULL AS int)),
        (layers, round) -> if(
            round > 1 AND NOT array_contains(array_compact(layers), round - 1),
            layers,
            zip_with(layers, needs, (layer, own) ->
                coalesce(layer, if(forall(own, other -> element_at(layers, other) IS NOT NULL), round, NULL)))))"""
_DEPENDENCIES_SQL = """
    transform(tool_calls, call -> filter(
        transform(coalesce(call.depends_on, array()), id -> CAST(array_position(tool_calls.id, id) AS int)),
        position -> position > 0))"""
_LAST_LAYER = 2**31 - 1
_CALL_KEY_COLUMNS = ("conv_id", "sent", "call_no")
_TRANSCRIPT_COLUMNS = (
    "conv_id",
    "position",
    "turn",
    "kind",
    "call_id",
    "tool",
    "problems",
    "json",
)


def link_tool_calls(messages: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """Turns messages into a transcript in which every call follows those it depends on and their results.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``, and may have ``tool_calls`` (see ``TOOL_CALLS``) and,
    where the role is ``tool``, the ``tool_call_id`` that the text answers. ``tools`` maps names to JSON Schemas.

    Returns ``conv_id``, ``position`` from 0, ``turn``, ``kind`` (message, call or result), ``call_id``, ``tool``,
    ``problems`` and ``json``. A message's calls follow it in layers of independent calls, each layer with its results,
    whenever those arrived. The JSON has sorted keys and no white space or trailing zeros; arguments and results that
    are not JSON stand as strings. Nothing is dropped for a problem, and results without a call stay at their turn:

    * calls: ``missing id``, ``duplicate id``, ``no result``, ``dependency cycle``, ``unknown dependency`` (on no call
      of this or an earlier message), ``unknown tool``, ``invalid json`` and the violations of the tool's schema;
    * results: ``no call``, ``duplicate result`` and ``before its call``.

    Repeated rows count once, and a hash orders messages that tie for a turn. A null turn comes first, null
    conversation ids form one conversation, and a null role or text is JSON's null. Texts of any length are kept whole,
    other columns are ignored, and an empty table gives no rows.
    """
    messages = _normalize_messages(messages)
    with ScratchDir(messages.sparkSession, "tool-calls") as scratch:
        outline = settle(messages.drop("role", "text").distinct(), "outline", scratch)
        calls = scratch.stage(_extract_calls(outline, tools), "calls")
        results = outline.filter("is_result").withColumn("key", _key("tool_call_id"))
        links = _CallResultIndex(calls, results, scratch)
        events = _build_message_events(outline)
        for more in (
            _build_call_events(calls, links),
            _build_result_events(results, links),
        ):
            events = events.unionByName(more, allowMissingColumns=True)
        placed = _with_positions(settle(events, "events", scratch))
    worded = _with_texts(placed.filter("kind != 'call'"), messages).withColumn(
        "json", _json_with_text()
    )
    return union_all(
        rows.select(*_TRANSCRIPT_COLUMNS)
        for rows in (worded, placed.filter("kind = 'call'"))
    )


def _with_positions(events: DataFrame) -> DataFrame:
    """Numbers all events in one sequence, which spreads a long conversation over tasks, and subtracts each start."""
    order = ["conv_id", "anchor", "layer", "step", "call_no", "sent"]
    numbered = add_row_numbers(
        events, order, "number", partial(settle, name="numbered")
    ).withColumn("conv", _key())
    starts = numbered.groupBy("conv").agg(F.min("number").alias("start"))
    return attach(numbered, starts, ["conv"], "number").selectExpr(
        "*", "sent.turn", "number - start AS position"
    )


def _with_texts(events: DataFrame, messages: DataFrame) -> DataFrame:
    """Adds ``role`` and ``text``. One shuffle of the texts serves both to drop repeated rows and to join.

    That needs scalar keys: a struct that was read back from Parquet is joined through a cast, which shuffles again.
    """
    keys = {
        "conv_turn": concat(_key(), to_json(array("sent.turn"))),
        "tie": col("sent.tie"),
    }
    texts = (
        messages.withColumns(keys)
        .select(*keys, "role", "text")
        .dropDuplicates(list(keys))
    )
    return events.withColumns(keys).join(texts, list(keys))


def _key(call_id: str | None = None) -> Column:
    """A join key for a conversation, even a null one, or for a call in it. It is null if the call has no id."""
    conversation = to_json(array("conv_id"))
    return concat(conversation, call_id) if call_id else conversation


def _to_json_object(**members: Column) -> Column:
    fields = [value.alias(name) for name, value in sorted(members.items())]
    return to_json(struct(*fields), {"ignoreNullFields": "false"}).alias("json")


def _json_with_text() -> Column:
    text = col("text")
    content = coalesce(parse_json_strict(text), text.cast("variant"))
    result = _to_json_object(
        type=lit("tool_result"), id=col("call_id"), name=col("tool"), content=content
    )
    message = _to_json_object(type=lit("message"), role=col("role"), content=text)
    return when(col("kind") == "result", result).otherwise(message)


def _collect_problems(conditions: Mapping[str, str]) -> Column:
    return array_compact(
        array(*[when(expr(condition), name) for name, condition in conditions.items()])
    )


def _normalize_messages(messages: DataFrame) -> DataFrame:
    """Adds ``sent``, by which messages are ordered and told apart."""
    types = {
        "role": "string",
        "text": "string",
        "tool_calls": TOOL_CALLS_TYPE,
        "tool_call_id": "string",
    }
    given = [
        (col(name) if name in messages.columns else lit(None)).cast(kind).alias(name)
        for name, kind in types.items()
    ]
    return (
        messages.select("conv_id", "turn", *given)
        .withColumn(
            "sent", struct("turn", xxhash64(to_json(struct(*types))).alias("tie"))
        )
        .withColumn("is_result", col("role").eqNullSafe("tool"))
    )


def _extract_calls(messages: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """A row for each call, with its layer, its JSON and what is wrong with its arguments."""
    calls = (
        messages.filter("size(tool_calls) > 0")
        .withColumn("needs", expr(_DEPENDENCIES_SQL))
        .withColumn("layers", expr(_LAYERS_SQL))
        .withColumn(
            "outside",
            expr(
                "transform(tool_calls, call -> array_except(call.depends_on, tool_calls.id))"
            ),
        )
        .selectExpr(
            "conv_id",
            "sent",
            "posexplode(arrays_zip(tool_calls, layers, outside)) AS (call_no, call)",
        )
        .selectExpr(
            "conv_id",
            "sent",
            "call_no",
            "call.layers AS layer",
            "call.outside",
            "call.tool_calls.*",
        )
        .withColumn("parsed", parse_json_strict(col("arguments")))
    )
    by_tool = [
        when(col("name") == name, find_schema_violations(col("parsed"), schema))
        for name, schema in tools.items()
    ]
    faults = concat(
        coalesce(*by_tool, array(lit("unknown tool"))),
        _collect_problems({"invalid json": "parsed IS NULL"}),
    )
    arguments = coalesce("parsed", col("arguments").cast("variant"))
    return calls.select(
        *["conv_id", "sent", "call_no", "outside"],
        coalesce("layer", lit(_LAST_LAYER)).alias("layer"),
        col("id").alias("call_id"),
        col("name").alias("tool"),
        _key("id").alias("key"),
        faults.alias("faults"),
        _to_json_object(
            type=lit("tool_call"), id=col("id"), name=col("name"), arguments=arguments
        ),
    )


def _external_dependencies(calls: DataFrame) -> DataFrame:
    """The ``key`` of each identifier outside its own message that the call at a ``place`` depends on."""
    needs = calls.select(
        "conv_id",
        struct(*_CALL_KEY_COLUMNS).alias("place"),
        explode("outside").alias("needed"),
    )
    return needs.select("place", _key("needed").alias("key"))


class _CallResultIndex:
    """For each identifier, its first call and first result. They are reduced first, so a reused one pairs up once."""

    def __init__(self, calls: DataFrame, results: DataFrame, scratch: ScratchDir):
        call = F.min(struct("sent", "call_no", "layer", "tool")).alias("call")
        first_calls = calls.filter("key IS NOT NULL").groupBy("key").agg(call)
        first_results = results.groupBy("key").agg(F.min("sent").alias("result"))
        links = settle(
            first_calls.join(first_results.hint("shuffle_hash"), "key", "left"),
            "links",
            scratch,
        )
        mentions = union_all(
            rows.select("key")
            for rows in (calls, results, _external_dependencies(calls))
        )
        self._salting = Salting(mentions, ["key"], "salt")
        self._links = self._salting.copy(links).hint("shuffle_hash")

    def attach(self, rows: DataFrame, row_id: str) -> DataFrame:
        """Adds ``call`` and ``result``. Rows that lack an identifier, or share a very common one, are spread out."""
        return (
            self._salting.deal(rows, row_id)
            .join(self._links, ["key", "salt"], "left")
            .drop("salt")
        )


def _build_message_events(messages: DataFrame) -> DataFrame:
    return messages.filter("NOT is_result").select(
        "conv_id",
        "sent",
        col("sent").alias("anchor"),
        lit("message").alias("kind"),
        array().cast("array<string>").alias("problems"),
    )


def _build_call_events(calls: DataFrame, links: _CallResultIndex) -> DataFrame:
    unmet = (
        links.attach(_external_dependencies(calls), "place")
        .filter("call IS NULL OR call.sent > place.sent")
        .select("place", lit(True).alias("unmet"))
        .distinct()
    )
    problems = {
        "missing id": "call_id IS NULL",
        "duplicate id": "call.sent != sent OR call.call_no != call_no",
        "no result": "result IS NULL",
        "dependency cycle": f"layer = {_LAST_LAYER}",
        "unknown dependency": "unmet",
    }
    return (
        links.attach(calls.withColumn("place", struct(*_CALL_KEY_COLUMNS)), "place")
        .join(unmet, "place", "left")
        .withColumns({"anchor": col("sent"), "step": lit(1), "kind": lit("call")})
        .withColumn("problems", concat(_collect_problems(problems), "faults"))
        .drop("key", "place", "outside", "faults", "call", "result", "unmet")
    )


def _build_result_events(results: DataFrame, links: _CallResultIndex) -> DataFrame:
    problems = {
        "no call": "call IS NULL",
        "duplicate result": "result != sent",
        "before its call": "turn < call.sent.turn",
    }
    return links.attach(results, "conv_id, sent").select(
        *["conv_id", "sent", "call.layer", "call.call_no", "call.tool"],
        coalesce("call.sent", "sent").alias("anchor"),
        lit(2).alias("step"),
        lit("result").alias("kind"),
        col("tool_call_id").alias("call_id"),
        _collect_problems(problems).alias("problems"),
    )
