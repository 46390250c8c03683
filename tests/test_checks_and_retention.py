"""Model judge, user checks, alert handlers and retention on made-up rows, by value."""

from __future__ import annotations

import datetime as dt
import json

import pandas as pd
import pytest
from pyspark.sql import functions as F

from agentlens.operators import alerts, pii
from agentlens.operators.listed_ranges import listed_connections
from agentlens.plans import containment, guardrails, retention, spans


@pytest.mark.parametrize("extra", [-1, 1])
def test_judge_with_the_wrong_number_of_answers(spark, extra):
    def judge(texts: pd.Series) -> list[str]:
        # Right for one text, but it loses or adds an answer for several.
        answers = [json.dumps({"pii_found": "name" in t, "pii_types": ["name"]}) for t in texts]
        return answers if len(answers) == 1 else (answers + answers)[: len(answers) + extra]

    texts = spark.createDataFrame([(1, "input", "my name"), (2, "input", "nothing"), (3, "input", None)], "seq long, field string, text string").coalesce(1)
    assert {r.seq: r.pii_found for r in pii.pii_judge(texts, judge).collect()} == {1: True, 2: False, 3: False}
    assert {r.pii_found for r in pii.pii_judge(texts, lambda texts: []).collect()} == {None}


def test_custom_checks_come_after_the_others(spark, sf001):
    plain = guardrails.check_all(spark, sf001)
    both = guardrails.custom_checks(spark, sf001)
    added = both.join(plain, plain.columns, "left_anti") if set(plain.columns) == set(both.columns) else both
    assert both.count() == plain.count() + added.count()
    exchanges = plain.select("seq").distinct().count()
    assert added.count() == exchanges * len(guardrails.EXAMPLE_CHECKS)
    last = plain.groupBy("seq").agg(F.max("check_no").alias("last"))
    assert added.join(last, "seq").where("check_no <= last").count() == 0


def test_a_failing_handler_does_not_stop_the_others(spark):
    ts = dt.datetime(2026, 12, 1)
    boundary = spark.createDataFrame([(ts, 7, "BLOCK", 0.5, "text")], "ts timestamp, pid long, action string, threat_score double, message string")
    events = spark.createDataFrame([(ts, "agent-1", "terminate", 0.9, "pending")], "created_at timestamp, agent_id string, action string, threat_score double, status string")
    taken = []

    def fails(df):
        raise RuntimeError("no connection")

    table = alerts.alert_events(boundary, events)
    report = alerts.dispatch(table, [("first", lambda df: taken.append(df.count())), ("broken", fails), ("last", lambda df: taken.append(df.count()))])
    assert taken == [2, 2]
    rows = alerts.with_deliveries(table, report).orderBy("source").collect()
    assert [(r.source, r.subject) for r in rows] == [("boundary", "pid:7"), ("containment", "agent:agent-1")]
    assert all((r.delivered_to, r.failed_handlers, r.errors) == (["first", "last"], ["broken"], ["RuntimeError: no connection"]) for r in rows)


@pytest.mark.parametrize("job,table,column,days", [
    (retention.session_retention, spans.agent_sessions, "start_time", 60),
    (retention.guardrail_retention, guardrails.guardrail_scan, "created_at", 30),
    (retention.containment_event_retention, containment.containment_event_ingest, "created_at", 30),
])
def test_retention_keeps_what_is_younger(spark, sf001, job, table, column, days):
    everything = table(spark, sf001).collect()
    moments = sorted(r[column] for r in everything)
    # The row in the middle is exactly as old as a row may not be any more.
    edge = moments[len(moments) // 2]
    as_of = edge.replace(tzinfo=dt.timezone.utc) + dt.timedelta(days=days)
    kept = job(spark, sf001, as_of=as_of).collect()
    assert sorted(map(repr, kept)) == sorted(repr(r) for r in everything if r[column] > edge)


def test_many_ranges_equal_brute_force(spark):
    # Made-up ranges in reserved address space, with nested, repeated and malformed ones.
    import ipaddress
    import random

    draw = random.Random(3)
    address = lambda: f"240.{draw.randrange(4)}.{draw.randrange(256)}.{draw.randrange(256)}"
    listed = [(k, dt.datetime(2026, 12, 1 + k % 9), f"{address()}/{draw.choice([8, 14, 20, 24, 28, 32])}", str(k)) for k in range(3000)]
    listed += [(9001, None, "240.0.0.0/33", "x"), (9002, None, "240.0.0/8", "x"), (9003, None, "host/8", "x"), (9004, None, "240.1.1.1/", "x"), (9005, dt.datetime(2026, 12, 30), "10.9.8.7", None)]
    made = [(k, None, "network_connect", 1, json.dumps({"address": a})) for k, a in enumerate([*(address() for _ in range(300)), "10.9.8.7", "::1", "240.0.0.999", ""])]
    events = spark.createDataFrame(made, "seq long, ts timestamp, event_type string, pid long, args string")
    got = {r.seq: r.entry_id for r in listed_connections(events, spark.createDataFrame(listed, "entry_id long, listed_at timestamp, cidr string, label string")).collect()}
    networks = [(ipaddress.ip_network(c, strict=False), at, k) for k, at, c, _ in listed if k < 9000 or k == 9005]
    expected = {}
    for seq, *_, args in made:
        try:
            own = ipaddress.IPv4Address(json.loads(args)["address"])
        except ValueError:
            continue
        held = [(n.prefixlen, at, k) for n, at, k in networks if own in n]
        if held:
            expected[seq] = max(held)[2]
    assert got == expected
