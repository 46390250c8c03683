"""Call trees against their DuckDB statements and on made-up traces."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from agentlens.operators import call_trees as C
from agentlens.plans import call_trees as P
from tests.oracle import assert_same, duckdb_over

CASES = [(P.span_tree_depth, P.SPAN_TREE_DEPTH_SQL), (P.agent_dependencies, P.AGENT_DEPENDENCIES_SQL)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_statement(spark, data_root, folder, job, sql):
    data = os.path.join(data_root, folder)
    if not os.path.isdir(data):
        pytest.skip(f"no folder {folder} beside the test data")
    assert_same(job(spark, data), duckdb_over(data), sql)


def test_long_chains_and_cycles(spark):
    calls = [("chain", str(k), str(k - 1) if k else "") for k in range(10_000)]
    calls += [("ring", str(k), str((k + 1) % 50)) for k in range(50)] + [("ring", "below", "7"), ("ring", "root", "gone"), ("ring", "call", "root")]
    calls += [("self", "a", "a"), ("self", "b", "a"), ("wide", "r", "")] + [("wide", f"c{k}", "r") for k in range(3000)]
    rows = spark.createDataFrame(calls, "trace_id string, span_id string, parent_span_id string").select(
        "*", F.lit(0).alias("received_at"), F.lit(0).alias("batch_id"), F.lit(0).alias("line_no"))
    got = {r.trace_id: tuple(r)[1:] for r in C.span_tree_depth(rows).collect()}
    assert got == {
        "chain": (10_000, 1, 10_000, "9999", 1, 0), "ring": (53, 1, 2, "call", 2, 51),
        "self": (2, 0, None, None, 2, 2), "wide": (3001, 1, 2, "c0", 3000, 0)}
