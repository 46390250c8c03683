"""Span ingest: normalisation, threat scoring, replace-by-latest and export views.

A delivered span record becomes a stored span row with defaults filled in,
times converted from epoch seconds, the hot model and token attributes lifted
to columns, and a threat level. The stored table keeps one row per
``(trace_id, span_id, start_time)``: the latest delivery.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agentlens.functions import json as J
from agentlens.functions.rules import KIND_CODES, PROVIDER_BY_FRAMEWORK
from agentlens.functions.time import DEFAULT_AS_OF, epoch_seconds_to_ts, shifted

SPAN_KEY = ["trace_id", "span_id", "start_time"]

def threat_level(attributes: Column, status: Column, duration_ms: Column) -> Column:
    """0 (safe) to 4 (critical); the first rule that holds decides.

    The lower-cased attribute text is searched as text, so keys count like
    values. Status must be exactly ``ERROR``; NULLs never match.
    """
    a = F.lower(F.coalesce(attributes, F.lit("")))
    return (
        F.when(a.contains("prompt_injection") | a.contains("exfiltration"), 4)
        .when(a.contains("unauthorized_tool"), 3)
        .when(F.coalesce(status == F.lit("ERROR"), F.lit(False)), 2)
        .when(F.coalesce(duration_ms > F.lit(30000.0), F.lit(False)), 1)
        .otherwise(0)
        .cast("int")
    )


def span_threat_levels(raw: DataFrame) -> DataFrame:
    return raw.select(
        "batch_id", "line_no", "trace_id", "span_id",
        threat_level(F.col("attributes"), F.col("status"), F.col("duration_ms")).alias("threat_level"),
    )


def _token_count(attrs: Column, key: str) -> Column:
    value = J.field(attrs, key)
    text = J.field_text(attrs, key)
    return (
        F.when(J.kind(value) == "BIGINT", F.try_variant_get(value, "$", "bigint"))
        .when((J.kind(value) == "STRING") & text.rlike(r"^[0-9]+\z"), text.try_cast("long"))
        .otherwise(F.lit(0))
    )


def normalize_fields(df: DataFrame, created_at: Column, leading: Sequence[str] = ()) -> DataFrame:
    """Stored span columns from raw span fields (times in epoch seconds).

    ``df`` carries the raw span columns; ``created_at`` is the delivery time.
    Nulls take defaults, other values are kept as given. ``leading`` columns
    are carried first; ``batch_id`` and ``line_no`` are carried last when present.
    """
    attrs = J.parse(F.col("attributes"))
    obj = F.when(J.is_object(F.col("_attrs")), F.col("_attrs"))
    staged = df.withColumn("_attrs", attrs).withColumn("_obj", obj)
    trace_id = F.coalesce(F.col("trace_id"), F.lit(""))
    span_id = F.coalesce(F.col("span_id"), F.lit(""))
    end_time = F.when(F.col("end_time").isNotNull() & (F.col("end_time") != 0), epoch_seconds_to_ts(F.col("end_time")))
    return staged.select(
        *leading,
        F.concat(trace_id, F.lit("_"), span_id).alias("sort_key"),
        trace_id.alias("trace_id"),
        span_id.alias("span_id"),
        F.coalesce(F.col("parent_span_id"), F.lit("")).alias("parent_span_id"),
        F.coalesce(F.col("framework"), F.lit("unknown")).alias("framework"),
        F.coalesce(F.col("agent_id"), F.lit("unknown")).alias("agent_id"),
        F.coalesce(F.col("session_id"), F.lit("")).alias("session_id"),
        F.coalesce(F.col("user_id"), F.lit("anonymous")).alias("user_id"),
        F.coalesce(F.col("kind"), F.lit("agent")).alias("kind"),
        F.coalesce(F.col("name"), F.lit("")).alias("name"),
        F.coalesce(epoch_seconds_to_ts(F.col("start_time")), F.timestamp_micros(F.lit(0))).alias("start_time"),
        end_time.alias("end_time"),
        F.coalesce(F.col("duration_ms"), F.lit(0.0)).alias("duration_ms"),
        F.coalesce(F.col("status"), F.lit("OK")).alias("status"),
        F.coalesce(F.col("error_message"), F.lit("")).alias("error_message"),
        F.coalesce(F.col("attributes"), F.lit("{}")).alias("attributes"),
        threat_level(F.col("attributes"), F.col("status"), F.col("duration_ms")).alias("threat_level"),
        F.coalesce(J.field_text(F.col("_obj"), "gen_ai.system"), F.lit("")).alias("gen_ai_system"),
        F.coalesce(J.field_text(F.col("_obj"), "gen_ai.request.model"), F.lit("")).alias("gen_ai_request_model"),
        F.coalesce(_token_count(F.col("_obj"), "gen_ai.usage.input_tokens"), F.lit(0)).cast("long")
        .alias("gen_ai_usage_input_tokens"),
        F.coalesce(_token_count(F.col("_obj"), "gen_ai.usage.output_tokens"), F.lit(0)).cast("long")
        .alias("gen_ai_usage_output_tokens"),
        created_at.alias("created_at"),
        *[c for c in ("batch_id", "line_no") if c in df.columns],
    )


def span_normalize(raw: DataFrame) -> DataFrame:
    """One stored span row per delivered record, repeats included."""
    return normalize_fields(raw, F.col("received_at"))


def dedup_latest(spans: DataFrame) -> DataFrame:
    """One row per span key: the latest delivery by (created_at, batch_id, line_no).

    Written as ``row_number() == 1`` so Spark applies a partial group limit
    before the shuffle: a key repeated many times (for instance every record
    with no ids) is cut to one row per map task before it moves.
    """
    w = Window.partitionBy(*SPAN_KEY).orderBy(
        F.col("created_at").desc_nulls_last(), F.col("batch_id").desc_nulls_last(), F.col("line_no").desc_nulls_last()
    )
    return spans.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


SPAN_TABLE_COLUMNS = [
    "trace_id", "span_id", "start_time", "source", "sort_key", "parent_span_id", "framework", "agent_id", "session_id", "user_id",
    "kind", "name", "end_time", "duration_ms", "status", "error_message", "attributes", "threat_level", "gen_ai_system",
    "gen_ai_request_model", "gen_ai_usage_input_tokens", "gen_ai_usage_output_tokens", "created_at",
]


def latest_of_sources(records: DataFrame, posted: DataFrame) -> DataFrame:
    """One row per span key from delivered records and posted spans: the latest one, of equal ones the record.

    ``source`` tells which it is, ``record`` or ``post``. Within a source the greatest
    batch and line, or post and place in the post, decides between equal times.
    """
    own = [c for c in SPAN_TABLE_COLUMNS if c != "source"]
    ranked = [
        df.select(*own, F.lit(source).alias("source"), F.lit(rank).alias("_rank"), F.col(a).cast("long").alias("_a"), F.col(b).cast("long").alias("_b"))
        for df, source, rank, a, b in ((records, "record", 1, "batch_id", "line_no"), (posted, "post", 0, "post_id", "span_index"))]
    w = Window.partitionBy(*SPAN_KEY).orderBy(*(F.col(c).desc_nulls_last() for c in ("created_at", "_rank", "_a", "_b")))
    return ranked[0].unionByName(ranked[1]).withColumn("_rn", F.row_number().over(w)).where("_rn = 1").select(*SPAN_TABLE_COLUMNS)


def span_provider(spans: DataFrame) -> DataFrame:
    """Model provider, numeric kind code and export status of each span."""
    recorded = J.field_text(J.parse(F.col("attributes")), "gen_ai.system")
    return spans.select(
        "trace_id", "span_id", "start_time",
        F.when(recorded.isNotNull() & (recorded != ""), recorded)
        .otherwise(provider_of(F.col("framework"))).alias("gen_ai_system"),
        kind_code(F.col("kind")).alias("kind_code"),
        F.when(F.col("status") == "OK", "OK").otherwise("ERROR").alias("status_code"),
    )


def provider_of(framework: Column) -> Column:
    expr = F.when(F.lit(False), F.lit(None).cast("string"))
    for fw, provider in PROVIDER_BY_FRAMEWORK.items():
        expr = expr.when(framework == fw, provider)
    return expr.otherwise(framework)


def kind_code(kind: Column) -> Column:
    lowered = F.lower(kind)
    expr = F.when(F.lit(False), F.lit(None).cast("int"))
    for name, code in KIND_CODES.items():
        expr = expr.when(lowered == name, code)
    return expr.otherwise(1).cast("int")


def retain(df: DataFrame, ts_col: str, ttl_days: float, as_of: dt.datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """Rows still alive under a time-to-live: ``ts + ttl > as_of``."""
    return df.filter(F.col(ts_col) > shifted(as_of, -ttl_days * 86400))
