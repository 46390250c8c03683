"""Tool-call parameters against the tool's registered schema.

A call is checked against the latest registration of its tool at or before
the call. Missing required names come first (in required order), then
values of the wrong type (in the call's key order). Types follow JSON
semantics: booleans pass ``integer`` and ``number``, ``1.0`` fails
``integer``, ``null`` fails every type; unknown type names and undeclared
keys pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agentlens.functions import json as J
from agentlens.functions.verdicts import passing, verdict
from agentlens.operators.ordered import DEFAULT_BUCKET_SECONDS, carry_last, time_bucket


def tool_calls(requests: DataFrame) -> DataFrame:
    """Exchange rows with a non-empty tool name and a JSON-object parameter text."""
    return requests.filter(
        (F.col("route") == "exchange") & F.col("tool_name").isNotNull() & (F.col("tool_name") != "")
        & _params_map(F.col("tool_params")).isNotNull()
    )


def _params_map(text: Column) -> Column:
    """Parameters as ``map<string,variant>``: NULL unless the text is a JSON object.

    Repeated keys keep their last value, as a JSON object reader does.
    """
    return F.from_json(J.object_text(text), "map<string,variant>")


def _type_fails(declared: Column, value: Column, written: Column) -> Column:
    """Whether a value misses its declared type; ``written`` is its text, which shows integers of any length."""
    k = J.kind(value)
    boolean = k == "BOOLEAN"
    return (
        F.when(declared == "string", k != "STRING")
        .when(declared == "integer", ~(boolean | (J.is_number_value(value) & F.coalesce(written.rlike(r"^-?[0-9]+\z"), F.lit(False)))))
        .when(declared == "number", ~(boolean | J.is_number_value(value)))
        .when(declared == "boolean", ~boolean)
        .when(declared == "array", ~F.coalesce(k.startswith("ARRAY"), F.lit(False)))
        .when(declared == "object", ~F.coalesce(k.startswith("OBJECT"), F.lit(False)))
        .otherwise(F.lit(False))
    )


def _with_schema(calls: DataFrame, schemas: DataFrame, bucket_seconds: int) -> DataFrame:
    """Attach the schema in force at each call: an as-of join as a prefix scan per tool."""
    schema_rows = schemas.select(
        "tool_name", F.col("registered_at").alias("_t"), F.lit(0).alias("_k"), F.lit(None).cast("long").alias("seq"),
        F.struct("required", "params").alias("_schema_row"),
    )
    call_rows = calls.select(
        "tool_name", F.col("ts").alias("_t"), F.lit(1).alias("_k"), "seq",
        F.lit(None).cast("struct<required:array<string>,params:array<struct<name:string,type:string>>>")
        .alias("_schema_row"),
    )
    merged = carry_last(
        schema_rows.unionByName(call_rows), ["tool_name"], ["_t", "_k", "seq"],
        time_bucket(F.col("_t"), bucket_seconds), F.col("_schema_row"), "_schema",
    )
    return calls.join(merged.filter(F.col("_k") == 1).select("seq", "_schema"), "seq")


def tool_validation(requests: DataFrame, schemas: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """A ``tool_parameter_validation`` verdict and violation list per checked call."""
    calls = _with_schema(tool_calls(requests), schemas, bucket_seconds)
    keys = F.array_distinct(F.json_object_keys(F.col("tool_params")))
    values = _params_map(F.col("tool_params"))
    written = F.from_json("tool_params", "map<string,string>")
    missing = F.transform(
        F.filter(F.col("_schema.required"), lambda r: ~F.array_contains(keys, r)),
        lambda r: F.concat(F.lit("Missing required parameter: "), r),
    )

    def declared(k: Column) -> Column:
        return F.get(F.filter(F.col("_schema.params"), lambda p: p["name"] == k), 0)["type"]

    wrong = F.transform(
        F.filter(keys, lambda k: F.coalesce(
            _type_fails(declared(k), F.try_element_at(values, k), F.try_element_at(written, k)),
            F.lit(False))),
        lambda k: F.concat(F.lit("Parameter "), k, F.lit(" has wrong type: expected "), declared(k)),
    )
    violations = F.when(F.col("_schema").isNull(), F.array().cast("array<string>")).otherwise(F.concat(missing, wrong))
    out = calls.withColumn("violations", violations)
    result = (
        F.when(F.col("_schema").isNull(),
               passing("tool_parameter_validation", F.concat(F.lit("No schema registered for tool: "), F.col("tool_name"))))
        .when(F.size(F.col("violations")) > 0,
              verdict("tool_parameter_validation", False, "MEDIUM", "block",
                      F.concat(F.lit("Parameter validation failed: "), F.array_join(F.col("violations"), ", "))))
        .otherwise(passing("tool_parameter_validation", "Parameters valid"))
    )
    return out.withColumn("tool", result).select(
        "seq", "tool_name", F.col("tool.guardrail_type").alias("guardrail_type"), F.col("tool.passed").alias("passed"),
        F.col("tool.severity").alias("severity"), F.col("tool.action").alias("action"),
        F.col("tool.description").alias("description"), "violations",
    )
