"""Queries without SQL statements, checked against brute-force Python over the same rows."""

from __future__ import annotations

import json
import re

from agentlens.functions import rules as R
from agentlens.plans import guardrails as G
from agentlens.plans import lifecycle as L
from agentlens.plans.common import load


def _obj(text):
    try:
        value = json.loads(text) if text is not None else None
    except ValueError:
        return {}
    return value if isinstance(value, dict) else {}


def test_pii_findings_match_python_regex(spark, sf01):
    requests = load(spark, sf01, "scan_requests").collect()
    expected = []
    for r in requests:
        texts = []
        if r.route in ("input", "exchange"):
            texts.append(("input", r.input_text or ""))
        if r.route in ("output", "exchange"):
            texts.append(("output", r.output_text or ""))
        for field, text in texts:
            n = 0
            for pii_type, pattern, severity in R.PII_PATTERNS:
                for m in re.finditer(pattern, text, flags=re.ASCII):
                    n += 1
                    expected.append((r.seq, field, n, pii_type, m.group(0), severity))
    got = [tuple(x) for x in G.pii_findings(spark, sf01).collect()]
    assert sorted(got) == sorted(expected)
    assert expected


def test_span_assembly_matches_a_sequential_pairing(spark, sf01):
    records = sorted(load(spark, sf01, "span_records").collect(), key=lambda r: r.seq)
    starts, ends = {}, {}
    for r in records:
        if r.span_id is None:
            continue
        if r.record_type == "start":
            starts.setdefault(r.span_id, r)
        elif r.record_type == "end":
            ends.setdefault(r.span_id, r)
    got = {r.span_id: r for r in L.span_assemble(spark, sf01).collect()}
    assert set(got) == set(starts)
    for span_id, s in starts.items():
        e = ends.get(span_id)
        g = got[span_id]
        assert g.trace_id == (s.trace_id or "") and g.kind == (s.kind or "")
        assert g.status == ((e.status if e else None) or "OK")
        assert (g.end_time is None) == (e is None)
        merged = {**_obj(s.attributes), **(_obj(e.attributes) if e else {})}
        assert json.loads(g.attributes) == merged


def test_span_context_matches_a_sequential_lookup(spark, sf01):
    records = sorted(load(spark, sf01, "span_records").collect(), key=lambda r: r.seq)
    starts = {}
    for r in records:
        if r.record_type == "start" and r.span_id is not None:
            starts.setdefault(r.span_id, r)
    contexts = [r for r in records if r.record_type == "context"]
    got = {r.span_id: r for r in L.span_context(spark, sf01).collect()}
    assert set(got) == set(starts)
    for span_id, s in starts.items():
        candidates = [c for c in contexts if s.session_id is not None and c.session_id == s.session_id
                      and c.ts <= s.ts]
        ctx = max(candidates, key=lambda c: (c.ts, c.seq)) if candidates else None
        framework = (ctx.framework if ctx else None) or "unknown"
        agent = s.agent_id or framework
        g = got[span_id]
        assert (g.user_id, g.framework, g.agent_id) == (((ctx.user_id if ctx else None) or ""), framework, agent)
        attrs = _obj(s.attributes)
        for key, value in (("framework", framework), ("agent.id", agent), ("session.id", s.session_id)):
            if value:
                attrs[key] = value
        assert json.loads(g.attributes) == attrs
