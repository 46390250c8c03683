"""Guardrail jobs against their DuckDB statements."""

from __future__ import annotations

import os

import pytest

from agentlens.plans import guardrails as G
from agentlens.plans import guardrails_sql as GS
from tests.oracle import assert_same, duckdb_over

CASES = [
    (G.injection_direct, GS.INJECTION_DIRECT_SQL),
    (G.injection_suspicious, GS.INJECTION_SUSPICIOUS_SQL),
    (G.injection_indirect, GS.INJECTION_INDIRECT_SQL),
    (G.injection_verdict, GS.INJECTION_VERDICT_SQL),
    (G.canary_plant, GS.CANARY_PLANT_SQL),
    (G.canary_leaks, GS.CANARY_LEAKS_SQL),
    (G.drift_baseline, GS.DRIFT_BASELINE_SQL),
    (G.drift_history, GS.DRIFT_HISTORY_SQL),
    (G.drift_verdict, GS.DRIFT_VERDICT_SQL),
    (G.pii_verdict, GS.PII_VERDICT_SQL),
    (G.scan_input, GS.SCAN_INPUT_SQL),
    (G.scan_output, GS.SCAN_OUTPUT_SQL),
    (G.tool_validation, GS.TOOL_VALIDATION_SQL),
    (G.check_all, GS.CHECK_ALL_SQL),
    (G.guardrail_scan, GS.GUARDRAIL_SCAN_SQL),
    (G.guardrail_daily, GS.GUARDRAIL_DAILY_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_oracle(spark, sf01, job, sql):
    assert_same(job(spark, sf01), duckdb_over(sf01), sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_oracle_on_odd_rows(spark, data_root, job, sql):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-row tables beside the test data")
    assert_same(job(spark, odd), duckdb_over(odd), sql)
