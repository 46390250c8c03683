"""Span lifecycle: assembling spans from start/end records, session context,
generative-AI attributes, framework callbacks, posted span envelopes and export.

Pairing start and end records is an equi-join of two per-span aggregates
(lowest seq wins), so retries and out-of-order arrival need no sort of the log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agentlens.functions import json as J
from agentlens.functions.time import millis_between
from agentlens.operators.ordered import DEFAULT_BUCKET_SECONDS, carry_last, running_count, time_bucket
from agentlens.operators.spans import normalize_fields, provider_of

ASSEMBLED_COLUMNS = [
    "span_id", "trace_id", "parent_span_id", "session_id", "agent_id", "name", "kind", "start_time", "end_time",
    "duration_ms", "status", "error_message", "attributes",
]

START_FIELDS = ["seq", "ts", "trace_id", "parent_span_id", "session_id", "agent_id", "name", "kind", "attributes"]
END_FIELDS = ["seq", "ts", "status", "error_message", "attributes"]


def first_starts(records: DataFrame) -> DataFrame:
    """The lowest-seq ``start`` record of each span id, as struct ``s``."""
    return records.filter((F.col("record_type") == "start") & F.col("span_id").isNotNull()).groupBy("span_id").agg(
        F.min_by(F.struct(*START_FIELDS), F.col("seq")).alias("s")
    )


def first_ends(records: DataFrame) -> DataFrame:
    return records.filter((F.col("record_type") == "end") & F.col("span_id").isNotNull()).groupBy("span_id").agg(
        F.min_by(F.struct(*END_FIELDS), F.col("seq")).alias("e")
    )


def assemble(starts: DataFrame, ends: DataFrame) -> DataFrame:
    """Pair starts (``s``) with ends (``e``, NULL when open) into spans."""
    return assemble_joined(starts.join(ends, "span_id", "left"))


def assemble_joined(joined: DataFrame) -> DataFrame:
    """Spans from rows of (span_id, start struct ``s``, end struct ``e`` or NULL)."""
    merged = J.merge_objects(J.object_or_empty(F.col("s.attributes")), J.object_or_empty(F.col("e.attributes")))
    return joined.select(
        "span_id",
        *[F.coalesce(F.col(f"s.{c}"), F.lit("")).alias(c)
          for c in ("trace_id", "parent_span_id", "session_id", "agent_id", "name", "kind")],
        F.col("s.ts").alias("start_time"),
        F.col("e.ts").alias("end_time"),
        millis_between(F.col("s.ts"), F.col("e.ts")).alias("duration_ms"),
        F.coalesce(F.col("e.status"), F.lit("OK")).alias("status"),
        F.coalesce(F.col("e.error_message"), F.lit("")).alias("error_message"),
        F.to_json(merged).alias("attributes"),
    )


def span_assemble(records: DataFrame) -> DataFrame:
    """Spans from the lifecycle log; a span with no end stays open (NULL end)."""
    return assemble(first_starts(records), first_ends(records))


def _string_object(pairs: dict[str, Column]) -> Column:
    """A ``map<string,variant>`` of the non-empty string values among ``pairs``."""
    text = F.to_json(F.map_filter(
        F.create_map(*[x for k, v in pairs.items() for x in (F.lit(k), v)]),
        lambda _k, v: v.isNotNull() & (v != ""),
    ))
    return F.from_json(J.object_text(text), "map<string,variant>")


def span_context(records: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Stamp each started span with its session's latest context at or before its start.

    The context lookup is an as-of join per session, done as a bucketed
    prefix scan over context and start rows together.
    """
    starts = first_starts(records).select("span_id", "s.*")
    contexts = records.filter(F.col("record_type") == "context").select(
        "session_id", "ts", F.lit(0).alias("_k"), "seq", F.struct("user_id", "framework").alias("_ctx_row"),
        F.lit(None).cast("string").alias("span_id"),
    )
    start_rows = starts.filter(F.col("session_id").isNotNull()).select(
        "session_id", "ts", F.lit(1).alias("_k"), "seq",
        F.lit(None).cast("struct<user_id:string,framework:string>").alias("_ctx_row"), "span_id",
    )
    carried = carry_last(
        contexts.filter(F.col("session_id").isNotNull()).unionByName(start_rows), ["session_id"], ["ts", "_k", "seq"],
        time_bucket(F.col("ts"), bucket_seconds), F.col("_ctx_row"), "_ctx",
    ).filter(F.col("_k") == 1).select("span_id", "_ctx")
    joined = starts.join(carried, "span_id", "left")
    ctx_fw = F.col("_ctx.framework")
    framework = F.when(ctx_fw.isNull() | (ctx_fw == ""), "unknown").otherwise(ctx_fw)
    agent = F.when(F.col("agent_id").isNull() | (F.col("agent_id") == ""), framework).otherwise(F.col("agent_id"))
    staged = joined.select(
        "span_id", "session_id", F.coalesce(F.col("_ctx.user_id"), F.lit("")).alias("user_id"),
        framework.alias("framework"), agent.alias("agent_id"), F.col("attributes").alias("_attrs"),
    )
    stamped = J.merge_objects(
        J.object_or_empty(F.col("_attrs")),
        _string_object({"framework": F.col("framework"), "agent.id": F.col("agent_id"),
                        "session.id": F.col("session_id")}),
    )
    return staged.select("span_id", "session_id", "user_id", "framework", "agent_id",
                         F.to_json(stamped).alias("attributes"))


GENAI_KEYS = [
    ("gen_ai.request.model", "request_model", "string"),
    ("gen_ai.system", "system", "string"),
    ("gen_ai.prompt.messages", "prompt_messages", "string"),
    ("gen_ai.request.temperature", "temperature", "double"),
    ("gen_ai.response.id", "response_id", "string"),
    ("gen_ai.response.model", "response_model", "string"),
    ("gen_ai.completion.content", "completion_content", "string"),
    ("gen_ai.completion.finish_reason", "finish_reason", "string"),
    ("gen_ai.usage.input_tokens", "input_tokens", "long"),
    ("gen_ai.usage.output_tokens", "output_tokens", "long"),
    ("gen_ai.usage.total_tokens", "total_tokens", "long"),
]


def span_genai_attributes(records: DataFrame) -> DataFrame:
    """Per span, the latest value of each generative-AI key across its request,
    response and usage records (highest seq holding the key wins)."""
    rows = records.filter(F.col("record_type").isin("request", "response", "usage") & F.col("span_id").isNotNull())
    rows = rows.withColumn("_m", F.from_json(J.object_text(F.col("attributes")), "map<string,string>"))
    aggs = []
    for key, name, dtype in GENAI_KEYS:
        holds = F.coalesce(F.map_contains_key(F.col("_m"), F.lit(key)), F.lit(False))
        latest = F.max_by(F.try_element_at(F.col("_m"), F.lit(key)), F.when(holds, F.col("seq")))
        aggs.append((latest if dtype == "string" else latest.try_cast(dtype)).alias(name))
    return rows.groupBy("span_id").agg(*aggs, F.count(F.lit(1)).cast("int").alias("record_count"))


# ------------------------------------------------------------------ framework callbacks

_CALLBACK_NAME_FIELD = {"crewai_task": "role", "autogen_reply": "name", "langchain_chain": "name",
                        "langchain_llm": "name", "langchain_tool": "name"}
_CALLBACK_PREFIX = {"crewai_task": "crewai.agent.", "autogen_reply": "autogen.agent.",
                    "langchain_chain": "langchain.", "langchain_llm": "langchain.llm.",
                    "langchain_tool": "langchain.tool."}
_CALLBACK_KIND = {"crewai_task": "agent", "autogen_reply": "agent", "langchain_chain": "action",
                  "langchain_llm": "llm", "langchain_tool": "tool", "llamaindex_retrieve": "retrieval"}


def _payload(path: str, payload: str = "s.payload") -> Column:
    return F.get_json_object(F.col(payload), path)


def callback_spans(events: DataFrame) -> DataFrame:
    """One span per run with a start: names, kinds and attributes by callback type."""
    starts = events.filter(F.col("phase") == "start").groupBy("run_id").agg(
        F.min_by(F.struct("seq", "ts", "framework", "callback", "session_id", "agent_id", "parent_run_id", "payload"),
                 F.col("seq")).alias("s")
    )
    terminals = events.filter(F.col("phase").isin("end", "error")).groupBy("run_id").agg(
        F.min_by(F.struct("seq", "ts", "phase", "payload"), F.col("seq")).alias("e")
    )
    joined = starts.join(terminals, "run_id", "left")
    cb = F.col("s.callback")
    name = F.when(cb == "llamaindex_retrieve", F.lit("llamaindex.retrieve"))
    kind = F.when(F.lit(False), F.lit(None).cast("string"))
    for callback, prefix in _CALLBACK_PREFIX.items():
        field = _CALLBACK_NAME_FIELD[callback]
        name = name.when(cb == callback, F.concat(F.lit(prefix), F.coalesce(_payload(f"$.{field}"), F.lit(""))))
    for callback, k in _CALLBACK_KIND.items():
        kind = kind.when(cb == callback, k)
    agent = (
        F.when(cb == "crewai_task", _payload("$.role"))
        .when(cb == "autogen_reply", _payload("$.name"))
        .otherwise(F.col("s.agent_id"))
    )
    detail = (
        F.when(cb == "crewai_task", F.substring(_payload("$.goal"), 1, 200))
        .when(cb == "llamaindex_retrieve", F.substring(_payload("$.query"), 1, 200))
    )
    is_end = F.col("e.phase") == "end"
    is_error = F.col("e.phase") == "error"

    def tokens(field: str) -> Column:
        value = _payload(f"$.token_usage.{field}", "e.payload").try_cast("long")
        return F.coalesce(F.when(is_end, value), F.lit(0)).cast("long")

    return joined.select(
        "run_id",
        F.coalesce(F.col("s.parent_run_id"), F.lit("")).alias("parent_span_id"),
        F.col("s.session_id").alias("session_id"),
        F.col("s.framework").alias("framework"),
        F.col("s.framework").alias("gen_ai_system"),
        F.coalesce(name, cb).alias("name"),
        F.coalesce(kind, F.lit("agent")).alias("kind"),
        agent.alias("agent_id"),
        F.col("s.ts").alias("start_time"),
        F.col("e.ts").alias("end_time"),
        millis_between(F.col("s.ts"), F.col("e.ts")).alias("duration_ms"),
        F.when(is_error, "ERROR").otherwise("OK").alias("status"),
        F.when(is_error, F.coalesce(_payload("$.error", "e.payload"), F.lit(""))).otherwise("").alias("error_message"),
        detail.alias("detail"),
        tokens("prompt_tokens").alias("input_tokens"),
        tokens("completion_tokens").alias("output_tokens"),
    )


# ------------------------------------------------------------------ posted envelopes

SPAN_FIELDS = ["trace_id", "span_id", "parent_span_id", "framework", "agent_id", "session_id", "user_id", "kind",
               "name", "status", "error_message"]


def _post_reason(v: Column) -> Column:
    spans = J.field(v, "spans")
    spans_kind = J.kind(spans)
    elements = F.try_variant_get(v, "$.spans", "array<variant>")

    def bad_element(e: Column) -> Column:
        return ~J.is_object(e)

    def bad_attributes(e: Column) -> Column:
        k = J.kind(J.field(e, "attributes"))
        return ~(k.isNull() | (k == "VOID") | F.coalesce(k.startswith("OBJECT"), F.lit(False)))

    return (
        F.when(v.isNull(), "invalid JSON")
        .when(~J.is_object(v), "body is not a JSON object")
        .when(spans.isNull(), F.lit(None).cast("string"))
        .when(spans_kind == "VOID", "spans is null")
        .when(~spans_kind.startswith("ARRAY"), "spans is not a list")
        .when(F.exists(elements, bad_element), "span is not an object")
        .when(F.exists(elements, bad_attributes), "span attributes is not an object")
    )


def validate_posts(posts: DataFrame) -> DataFrame:
    """Posts with ``_v`` (parsed body) and ``reject_reason`` (NULL when accepted)."""
    return posts.withColumn("_v", J.parse(F.col("body"))).withColumn("reject_reason", _post_reason(F.col("_v")))


def posted_spans(validated: DataFrame) -> DataFrame:
    """Normalised spans of the accepted posts, in list order per post."""
    accepted = validated.filter(F.col("reject_reason").isNull())
    exploded = accepted.select(
        "post_id", "received_at",
        F.posexplode(F.coalesce(F.try_variant_get(F.col("_v"), "$.spans", "array<variant>"),
                                F.array().cast("array<variant>"))).alias("span_index", "_e"),
    )
    e = F.col("_e")
    attrs = J.field(e, "attributes")
    raw = exploded.select(
        "post_id", "span_index", "received_at",
        *[J.field_text(e, f).alias(f) for f in SPAN_FIELDS],
        *[F.try_variant_get(e, f"$.{f}", "double").alias(f) for f in ("start_time", "end_time", "duration_ms")],
        F.when(J.is_object(attrs), F.to_json(attrs)).alias("attributes"),
    )
    return normalize_fields(raw, F.col("received_at"), leading=["post_id", "span_index"])


def span_post_ingest(posts: DataFrame) -> DataFrame:
    validated = validate_posts(posts)
    return posted_spans(validated)


# ------------------------------------------------------------------ export


def export_envelopes(spans: DataFrame, size: int = 100, bucket_seconds: int = 86400) -> DataFrame:
    """Per session, spans in (start_time, span_id) order cut into envelopes of ``size``.

    Positions come from a bucketed prefix count, so one very large session is
    numbered by many tasks; each envelope then gathers at most ``size`` spans.
    """
    numbered = running_count(
        spans, ["session_id"], [F.col("start_time").asc(), F.col("span_id").asc()],
        time_bucket(F.col("start_time"), bucket_seconds), F.lit(True), "_pos",
    )
    attrs = J.object_or_empty(F.col("attributes"))
    provider = F.from_json(F.to_json(F.create_map(F.lit("gen_ai.system"), provider_of(F.col("framework")))),
                           "map<string,variant>")
    attrs = F.when(F.map_contains_key(attrs, F.lit("gen_ai.system")), attrs).otherwise(F.map_concat(attrs, provider))
    span = F.struct(
        *[F.col(c) for c in SPAN_FIELDS[:9]],
        (F.unix_micros(F.col("start_time")) / F.lit(1_000_000.0)).alias("start_time"),
        (F.unix_micros(F.col("end_time")) / F.lit(1_000_000.0)).alias("end_time"),
        "duration_ms", "status", "error_message", attrs.alias("attributes"),
    )
    text = F.to_json(span, {"ignoreNullFields": "false"})
    rows = numbered.select("session_id", F.floor((F.col("_pos") - 1) / size).cast("int").alias("envelope_no"),
                           F.col("_pos"), text.alias("_json"))
    grouped = rows.groupBy("session_id", "envelope_no").agg(
        F.array_sort(F.collect_list(F.struct("_pos", "_json"))).alias("_spans")
    )
    body = F.concat(F.lit('{"resourceSpans":[{"spans":['),
                    F.array_join(F.transform(F.col("_spans"), lambda x: x["_json"]), ","), F.lit("]}]}"))
    return grouped.select("session_id", "envelope_no", F.size("_spans").cast("int").alias("span_count"),
                          body.alias("body"))
