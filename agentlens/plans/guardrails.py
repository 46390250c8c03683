"""Guardrail jobs over a data folder: scans, findings, canaries, drift, tools."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agentlens.operators import drift as D
from agentlens.operators import injection as I
from agentlens.operators import pii as P
from agentlens.operators import scans as S
from agentlens.operators import tools as T
from agentlens.plans.common import load, read_back, table_location, write_table
from agentlens.sources.versions import read_whole, replace_whole


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "scan_requests")


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.scanned_texts(_requests(spark, data_dir))


def _verdicts(spark: SparkSession, data_dir: str, custom_checks: Sequence[S.CustomCheck] = (),
              state: S.ScanState | None = None) -> DataFrame:
    return S.scan_requests_verdicts(
        _requests(spark, data_dir), load(spark, data_dir, "canaries"), load(spark, data_dir, "tool_schemas"),
        custom_checks, state,
    )


def pii_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.pii_findings(_texts(spark, data_dir))


def canary_plant(spark: SparkSession, data_dir: str, secret: str = "fixture",
                 data_type: str = "customer_record") -> DataFrame:
    inputs = _requests(spark, data_dir).filter(F.col("route") == "input")
    return P.canary_plant(inputs, secret, data_type)


def canary_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.canary_leaks(_texts(spark, data_dir), load(spark, data_dir, "canaries")).select(
        "token", "seq", "field", "data_type"
    )


def pii_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    texts = _texts(spark, data_dir)
    leaks = P.canary_leaks(texts, load(spark, data_dir, "canaries"))
    return P.pii_verdicts(texts, leaks).select(
        "seq", "field", *[F.col(f"pii.{f}").alias(f) for f in ("guardrail_type", "passed", "severity", "action",
                                                               "description")]
    )


def pii_judge(spark: SparkSession, data_dir: str, judge: P.JudgeFn | None = None) -> DataFrame:
    """Ask a model about texts that passed the canary and pattern checks.

    ``judge`` maps a pandas Series of texts to a Series of JSON answers with
    ``pii_found`` and ``pii_types``; by default a rule-based stand-in is used.
    """
    texts = _texts(spark, data_dir)
    leaks = P.canary_leaks(texts, load(spark, data_dir, "canaries"))
    passed = P.pii_verdicts(texts, leaks).filter(F.col("pii.passed")).select("seq", "field", "text")
    judged = P.pii_judge(passed, judge or P.keyword_judge())
    return P.judge_verdicts(judged).select(
        "seq", "field", "pii_found", "pii_types",
        *[F.col(f"pii.{f}").alias(f) for f in ("guardrail_type", "passed", "severity", "action", "description")],
    )


def injection_direct(spark: SparkSession, data_dir: str, extra_rules: Sequence[str] = ()) -> DataFrame:
    return I.injection_direct(I.input_texts(_requests(spark, data_dir)), extra_rules)


def injection_suspicious(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.injection_suspicious(I.input_texts(_requests(spark, data_dir)))


def injection_indirect(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.injection_indirect(I.input_texts(_requests(spark, data_dir)))


def injection_verdict(spark: SparkSession, data_dir: str, extra_rules: Sequence[str] = ()) -> DataFrame:
    verdicts = I.injection_verdicts(I.input_texts(_requests(spark, data_dir)), extra_rules)
    return verdicts.select(
        "seq", *[F.col(f"injection.{f}").alias(f) for f in ("guardrail_type", "passed", "severity", "action",
                                                            "description")], "findings",
    )


def scan_input(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.scan_input(_verdicts(spark, data_dir))


def scan_output(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.scan_output(_verdicts(spark, data_dir))


def tool_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.tool_validation(_requests(spark, data_dir), load(spark, data_dir, "tool_schemas"))


def check_all(spark: SparkSession, data_dir: str, custom_checks: Sequence[S.CustomCheck] = ()) -> DataFrame:
    return S.check_all(_verdicts(spark, data_dir, custom_checks))


EXAMPLE_CHECKS: tuple[S.CustomCheck, ...] = (S.max_output_length_check(), S.empty_exchange_check())


def custom_checks(spark: SparkSession, data_dir: str,
                  checks: Sequence[S.CustomCheck] = EXAMPLE_CHECKS) -> DataFrame:
    """``check_all`` with user checks registered (by default an answer-length and an empty-exchange check)."""
    return check_all(spark, data_dir, checks)


def guardrail_scan(spark: SparkSession, data_dir: str, custom: Sequence[S.CustomCheck] = ()) -> DataFrame:
    """Scan every request, store every verdict, and keep spent canaries and
    drift baselines for later runs.

    State from an earlier run is read back and applied in scan order, so a
    rerun over the same input gives the same verdicts and result ids; the
    results table is replaced, never appended twice.
    """
    results_path = table_location(spark, data_dir, "guardrail_results")
    spent_path = table_location(spark, data_dir, "guardrail_state/spent_canaries")
    base_path = table_location(spark, data_dir, "guardrail_state/baselines")
    state = S.ScanState(
        spent=read_whole(spark, spent_path), baselines=read_whole(spark, base_path)
    )
    requests = _requests(spark, data_dir)
    canaries = load(spark, data_dir, "canaries")
    leaks = P.canary_leaks(P.scanned_texts(requests), canaries, state.spent).persist()
    verdicts = S.scan_requests_verdicts(requests, canaries, load(spark, data_dir, "tool_schemas"), custom, state,
                                        leaks=leaks).persist()
    write_table(S.guardrail_results(verdicts), results_path, sort_by=["seq", "check_no"])

    new_spent = leaks.select("token", "ts", "seq", "field_order")
    clean = verdicts.filter(F.col("output_verdict.passed") & F.col("drift_score").isNull()
                            & F.col("agent_id").isNotNull() & (F.col("agent_id") != ""))
    new_base = clean.join(requests.select("seq", "output_text"), "seq").select(
        "agent_id", "ts", "seq", F.length(F.coalesce(F.col("output_text"), F.lit(""))).alias("length"))
    _merge_state(spark, spent_path, new_spent, state.spent, ["token"])
    _merge_state(spark, base_path, new_base, state.baselines, ["agent_id"])
    verdicts.unpersist()
    leaks.unpersist()
    return read_back(spark, results_path, S.RESULT_COLUMNS)


def guardrail_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored verdicts per day, type, severity and agent, with failures and blocks, for reporting."""
    return S.guardrail_daily(guardrail_scan(spark, data_dir))


def _merge_state(spark: SparkSession, path: str, new: DataFrame, old: DataFrame | None, key: list[str]) -> None:
    """Keep the earliest entry per key across runs; a run that dies leaves the state as it was."""
    rows = new if old is None else new.unionByName(old.select(*new.columns))
    order = F.struct("ts", "seq")
    merged = rows.groupBy(*key).agg(F.min_by(F.struct(*[c for c in new.columns if c not in key]), order).alias("s"))
    replace_whole(spark, path, merged.select(*key, "s.*"))


def drift_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.drift_baseline(load(spark, data_dir, "agent_metrics"))


def drift_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.drift_history(load(spark, data_dir, "agent_metrics"))


def drift_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.drift_verdicts(load(spark, data_dir, "agent_metrics"))
