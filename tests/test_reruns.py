"""Jobs that store tables give the same table when run again over the same input."""

from __future__ import annotations

import pytest

from agentlens.plans import guardrails


def test_guardrail_rerun_keeps_ids_unique(spark, sf01):
    once = sorted(map(repr, guardrails.guardrail_scan(spark, sf01).collect()))
    twice = guardrails.guardrail_scan(spark, sf01)
    assert twice.count() == twice.select("result_id").distinct().count()
    assert sorted(map(repr, twice.collect())) == once
