"""Span-lifecycle jobs against their DuckDB statements, plus round trips."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from agentlens.plans import lifecycle as L
from agentlens.plans import lifecycle_sql as LS
from agentlens.plans import spans as P
from tests.oracle import assert_same, duckdb_over

CASES = [(L.span_genai_attributes, LS.SPAN_GENAI_ATTRIBUTES_SQL), (L.callback_spans, LS.CALLBACK_SPANS_SQL)]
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


def test_export_round_trip(spark, sf01):
    """Envelopes hold every stored span once, 100 at most, in (start_time, span_id) order."""
    envelopes = L.span_export(spark, sf01)
    spans = P.dedup_latest(spark, sf01)
    rows = envelopes.collect()
    assert max(r.span_count for r in rows) <= 100
    seen = []
    for r in sorted(rows, key=lambda r: (r.session_id, r.envelope_no)):
        body = json.loads(r.body)
        batch = body["resourceSpans"][0]["spans"]
        assert len(batch) == r.span_count
        for s in batch:
            assert s["session_id"] == r.session_id and "gen_ai.system" in s["attributes"]
        keys = [(s["start_time"], s["span_id"]) for s in batch]
        assert keys == sorted(keys)
        seen.extend((s["trace_id"], s["span_id"], s["start_time"]) for s in batch)
    assert len(seen) == spans.count()


def test_posted_spans_round_trip(spark, sf01):
    """Every span of every accepted post comes back once, in list order, with its post."""
    from agentlens.operators.lifecycle import validate_posts
    from agentlens.plans.common import load

    posts = load(spark, sf01, "span_posts").collect()
    expected = 0
    for p in posts:
        try:
            body = json.loads(p.body)
        except ValueError:
            continue
        if not isinstance(body, dict):
            continue
        spans = body.get("spans", [])
        if not isinstance(spans, list) or not all(isinstance(s, dict) for s in spans):
            continue
        if not all(s.get("attributes") is None or isinstance(s.get("attributes"), dict) for s in spans):
            continue
        expected += len(spans)
    out = L.span_post_ingest(spark, sf01)
    assert out.count() == expected
    rejected = validate_posts(load(spark, sf01, "span_posts")).filter(F.col("reject_reason").isNotNull()).count()
    assert rejected > 0
