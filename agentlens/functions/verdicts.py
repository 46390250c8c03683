"""Guardrail verdicts as struct columns.

A verdict is ``(guardrail_type, passed, severity, action, description)``.
Passing verdicts are INFO and ``allow``; failing ones have ``passed`` false
even when the action is only ``alert``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from agentlens.functions.rules import SEVERITY_RANK

VERDICT_FIELDS = ["guardrail_type", "passed", "severity", "action", "description"]
VERDICT_TYPE = "struct<guardrail_type:string,passed:boolean,severity:string,action:string,description:string>"


def _lit(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def verdict(guardrail_type, passed, severity, action, description) -> Column:
    return F.struct(
        _lit(guardrail_type).cast("string").alias("guardrail_type"),
        _lit(passed).cast("boolean").alias("passed"),
        _lit(severity).cast("string").alias("severity"),
        _lit(action).cast("string").alias("action"),
        _lit(description).cast("string").alias("description"),
    )


def passing(guardrail_type: str, description) -> Column:
    return verdict(guardrail_type, True, "INFO", "allow", description)


def failed(v: Column) -> Column:
    """True when a verdict column is present and did not pass."""
    return v.isNotNull() & ~v["passed"]


def flatten(v: Column) -> list[Column]:
    return [v[f].alias(f) for f in VERDICT_FIELDS]


def severity_name(rank: Column) -> Column:
    expr = F.when(F.lit(False), F.lit(None).cast("string"))
    for name, r in SEVERITY_RANK.items():
        expr = expr.when(rank == r, name)
    return expr


def four_decimals(value: Column) -> Column:
    """Fixed four-decimal text of a score (half-up on the decimal value)."""
    return value.cast("decimal(20,4)").cast("string")
