"""Span jobs against their DuckDB statements, on the sf0.01 tables."""

from __future__ import annotations

import os

import pytest

from agentlens.plans import spans as P
from agentlens.plans import spans_sql as S
from tests.oracle import assert_same, duckdb_over

CASES = [
    (P.span_normalize, S.SPAN_NORMALIZE_SQL),
    (P.span_threat_level, S.SPAN_THREAT_LEVEL_SQL),
    (P.dedup_latest, S.DEDUP_LATEST_SQL),
    (P.session_hourly, S.SESSION_HOURLY_SQL),
    (P.agent_daily, S.AGENT_DAILY_SQL),
    (P.framework_daily, S.FRAMEWORK_DAILY_SQL),
    (P.threat_hourly, S.THREAT_HOURLY_SQL),
    (P.framework_active_sessions, S.FRAMEWORK_ACTIVE_SESSIONS_SQL),
    (P.session_stats, S.SESSION_STATS_SQL),
    (P.agent_stats, S.AGENT_STATS_SQL),
    (P.framework_usage, S.FRAMEWORK_USAGE_SQL),
    (P.threat_timeline, S.THREAT_TIMELINE_SQL),
    (P.trace_lookup, S.TRACE_LOOKUP_SQL),
    (P.session_summary, S.SESSION_SUMMARY_SQL),
    (P.threat_search, S.THREAT_SEARCH_SQL),
    (P.cost_analysis, S.COST_ANALYSIS_SQL),
    (P.top_agents, S.TOP_AGENTS_SQL),
    (P.span_provider, S.SPAN_PROVIDER_SQL),
    (P.span_retention, S.SPAN_RETENTION_SQL),
    (P.agent_sessions, S.AGENT_SESSIONS_SQL),
    (P.observations_build, S.DEDUP_LATEST_SQL),
    (P.security_event_ingest, S.SECURITY_EVENT_INGEST_SQL),
    (P.security_event_retention, S.SECURITY_EVENT_RETENTION_SQL),
    (P.session_security_events, S.SESSION_SECURITY_EVENTS_SQL),
    (P.session_report, S.SESSION_REPORT_SQL),
]


@pytest.fixture(scope="module")
def con(sf01):
    return duckdb_over(sf01)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle(spark, sf01, con, job, sql):
    assert_same(job(spark, sf01), con, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle_on_odd_rows(spark, data_root, job, sql):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-row tables beside the test data")
    assert_same(job(spark, odd), duckdb_over(odd), sql)


def test_rollup_counts_sum_to_span_count(spark, sf01):
    spans = P.dedup_latest(spark, sf01).count()
    for df, col in [(P.session_hourly(spark, sf01), "span_count"), (P.agent_daily(spark, sf01), "total_spans")]:
        assert df.groupBy().sum(col).collect()[0][0] == spans
