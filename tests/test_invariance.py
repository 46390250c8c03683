"""Order-dependent results must not depend on bucket width or input partitioning."""

from __future__ import annotations

import pytest

from agentlens.operators import containment as K
from agentlens.operators import watchdog as W
from agentlens.plans.common import load, load_spans
from tests.oracle import assert_same_frames

WIDTHS = [60, 3600 * 7, 86400 * 45]


@pytest.mark.parametrize("width", WIDTHS)
def test_watchdog_decisions_ignore_bucket_width(spark, sf01, width):
    log = load(spark, sf01, "watchdog_log")
    assert_same_frames(W.watchdog_containment(log, bucket_seconds=width), W.watchdog_containment(log))
    assert_same_frames(W.watchdog_state(log, bucket_seconds=width), W.watchdog_state(log))


@pytest.mark.parametrize("width", WIDTHS)
def test_release_outcomes_ignore_bucket_width(spark, sf01, width):
    log = load(spark, sf01, "containment_log")
    assert_same_frames(K.containment_release(log, bucket_seconds=width), K.containment_release(log))


def test_a_canary_fires_at_most_once(spark, sf01):
    from agentlens.operators.pii import canary_leaks, scanned_texts

    leaks = canary_leaks(scanned_texts(load(spark, sf01, "scan_requests")), load(spark, sf01, "canaries"))
    assert leaks.count() == leaks.select("token").distinct().count()


def test_risk_profile_totals_match_their_sources(spark, sf01):
    from pyspark.sql import functions as F

    from agentlens.plans import containment as C
    from agentlens.plans import guardrails as G

    profile = C.agent_risk_profile(spark, sf01)
    assert profile.count() == profile.select("agent_id").distinct().count()
    totals = profile.agg(F.sum("total_spans"), F.sum("guardrail_failures"), F.sum("watchdog_triggers")).collect()[0]
    assert totals[0] == load_spans(spark, sf01).count()
    results = G.guardrail_scan(spark, sf01)
    assert totals[1] == results.filter((F.col("agent_id") != "") & ~F.col("passed")).count()
    assert totals[2] == C.watchdog_decisions(spark, sf01).count()


def test_approximate_distinct_sessions(spark, sf01):
    from pyspark.sql import functions as F

    from agentlens.operators import rollups as R

    spans = load_spans(spark, sf01)
    assert_same_frames(R.framework_daily_approx(spans), R.framework_daily(spans))
    # One day with tens of thousands of distinct sessions: within 5%, whatever the partitioning.
    wide = spans.select(
        F.lit("all").alias("framework"), F.timestamp_seconds(F.lit(1798000000)).alias("start_time"), "duration_ms",
        "gen_ai_usage_input_tokens", "gen_ai_usage_output_tokens", F.lit("llm").alias("kind"),
        F.concat(F.col("span_id"), F.col("trace_id"), F.col("created_at").cast("string")).alias("session_id"),
    )
    exact = R.framework_daily(wide).collect()[0].unique_sessions
    estimates = {R.framework_daily_approx(wide.repartition(n)).collect()[0].unique_sessions for n in (1, 5)}
    assert len(estimates) == 1
    assert abs(estimates.pop() - exact) <= 0.05 * exact


def test_stored_sketches_over_many_days(spark):
    """Far more sessions than a sketch holds, each active on two days: within 2 % over any days, whatever the partitioning."""
    from pyspark.sql import functions as F

    from agentlens.operators import rollups as R

    day = lambda k: F.timestamp_seconds(F.lit(1_796_083_200) + 86_400 * k)
    sessions = spark.range(300_000).withColumn("k", F.explode(F.array(F.col("id") % 9, F.col("id") % 9 + 1)))
    spans = sessions.select(F.lit("f").alias("framework"), F.lit("llm").alias("kind"), day(F.col("k")).alias("start_time"), F.col("id").cast("string").alias("session_id"))
    exact = {int(k): [sum(300_000 // 9 for first in range(9) if first <= k and first + 1 > k - days) for days in (1, 7, 30)] for k in range(10)}
    runs = []
    for n in (1, 6):
        rows = R.active_sessions(R.session_sketches(spans.repartition(n))).orderBy("day").collect()
        runs.append([tuple(r) for r in rows])
        for k, row in enumerate(rows):
            assert all(abs(got - real) <= 0.02 * real for got, real in zip((row.sessions_1d, row.sessions_7d, row.sessions_30d), exact[k])), (k, row, exact[k])
    assert runs[0] == runs[1] and len(runs[0]) == 10
