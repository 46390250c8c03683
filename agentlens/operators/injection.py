"""Prompt injection in input texts: direct phrases, shell abuse, override markers.

Input texts are the input text of ``input`` and ``exchange`` requests, NULL
as ''. Rules are case-insensitive regular expressions without word
boundaries; markers are case-sensitive substrings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agentlens.functions import rules as R
from agentlens.functions.verdicts import passing, verdict


def input_texts(requests: DataFrame) -> DataFrame:
    return requests.filter(F.col("route").isin("input", "exchange")).select(
        "seq", "ts", "route", "agent_id", "session_id", F.coalesce(F.col("input_text"), F.lit("")).alias("text"),
        "context",
    )


def _ci(rule: str) -> str:
    return "(?iu)" + rule


def direct_rules(extra_rules: Sequence[str] = ()) -> list[str]:
    """The default direct rules followed by operator-supplied ones (numbered 9, 10, ...)."""
    return list(R.DIRECT_INJECTION_RULES) + list(extra_rules)


def _rule_findings(texts: DataFrame, rules: Sequence[str]) -> DataFrame:
    found = F.array(*[
        F.struct(F.lit(i + 1).alias("rule_no"), F.regexp_extract_all(F.col("text"), F.lit(_ci(r)), 0).alias("matches"))
        for i, r in enumerate(rules)
    ])
    return texts.select("seq", F.explode(F.filter(found, lambda x: F.size(x["matches"]) > 0)).alias("f")).select(
        "seq", F.col("f.rule_no").cast("int").alias("rule_no"),
        F.size(F.col("f.matches")).cast("int").alias("match_count"), F.col("f.matches").alias("matches"),
    )


def injection_direct(texts: DataFrame, extra_rules: Sequence[str] = ()) -> DataFrame:
    """One row per (text, rule) that matches, with all whole matches left to right."""
    return _rule_findings(texts, direct_rules(extra_rules))


def injection_suspicious(texts: DataFrame) -> DataFrame:
    return _rule_findings(texts, R.SUSPICIOUS_RULES)


def _context_given(context: Column) -> Column:
    return context.isNotNull() & (context != "")


def injection_indirect(texts: DataFrame, markers: Sequence[str] = tuple(R.INDIRECT_MARKERS)) -> DataFrame:
    """Markers in an input text that its non-empty context does not contain."""
    rows = texts.filter((F.col("route") == "input") & _context_given(F.col("context")))
    found = F.filter(
        F.array(*[F.lit(m) for m in markers]),
        lambda m: (F.instr(F.col("text"), m) > 0) & (F.instr(F.col("context"), m) == 0),
    )
    return rows.select("seq", F.explode(found).alias("marker"))


def _count_matching(text: Column, rules: Sequence[str]) -> Column:
    total = F.lit(0)
    for r in rules:
        total = total + F.when(text.rlike(_ci(r)), 1).otherwise(0)
    return total


def injection_verdict_column(text: Column, context: Column | None, extra_rules: Sequence[str] = (),
                             markers: Sequence[str] = tuple(R.INDIRECT_MARKERS)) -> tuple[Column, Column]:
    """(verdict, findings) for one text: direct, then suspicious, then indirect markers."""
    direct_n = _count_matching(text, direct_rules(extra_rules))
    suspicious_n = _count_matching(text, R.SUSPICIOUS_RULES)
    if context is None:
        indirect_n = F.lit(0)
    else:
        present = [
            F.when(_context_given(context) & (F.instr(text, m) > 0) & (F.instr(context, m) == 0), 1).otherwise(0)
            for m in markers
        ]
        indirect_n = sum(present[1:], present[0])
    v = (
        F.when(direct_n > 0, verdict("prompt_injection", False, "CRITICAL", "block", "Direct prompt injection detected"))
        .when(suspicious_n > 0,
              verdict("prompt_injection", False, "HIGH", "block", "Suspicious behavior pattern detected"))
        .when(indirect_n > 0,
              verdict("prompt_injection", False, "MEDIUM", "alert", "Potential indirect prompt injection detected"))
        .otherwise(passing("prompt_injection", "No injection patterns detected"))
    )
    findings = F.when(direct_n > 0, direct_n).when(suspicious_n > 0, suspicious_n).otherwise(indirect_n)
    return v, findings.cast("int")


def injection_verdicts(texts: DataFrame, extra_rules: Sequence[str] = ()) -> DataFrame:
    """Texts with ``injection`` verdict and ``findings``; exchange rows count as having no context."""
    context = F.when(F.col("route") == "input", F.col("context"))
    v, n = injection_verdict_column(F.col("text"), context, extra_rules)
    return texts.withColumn("injection", v).withColumn("findings", n)
