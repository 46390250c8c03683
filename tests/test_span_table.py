"""The span table from both ingest routes, and the store that replaces its parts."""

from __future__ import annotations

import glob
import json
import os

import pytest
from pyspark.sql import functions as F
from agentlens.plans import spans as P
from agentlens.plans.common import table_location
from agentlens.sources import versions
from agentlens.sources.schemas import RAW_SPANS, SPAN_POSTS


def _deliver(spark, folder, days):
    """Made-up records, one a day from 2026-12-01 on, and a post for each of them."""
    first = 1_796_083_200
    records = [(None, day, 0, "t", f"s{day}", None, None, "a", "x", None, None, None, None, None, float(first + 86_400 * day), None, None, None) for day in days]
    raw = spark.createDataFrame(records, RAW_SPANS).withColumn("received_at", F.timestamp_seconds(F.col("start_time") + 60))
    raw.coalesce(1).write.mode("append").parquet(f"{folder}/raw_spans.parquet")
    bodies = [(day, None, None, json.dumps({"spans": [{"trace_id": "t", "span_id": f"p{day}", "start_time": first + 86_400 * day}]})) for day in days]
    spark.createDataFrame(bodies, SPAN_POSTS).withColumn("received_at", F.lit("2027-02-01").cast("timestamp")).coalesce(1).write.mode("append").parquet(f"{folder}/span_posts.parquet")


def test_new_input_leaves_other_months_alone(spark, scratch_dir):
    _deliver(spark, scratch_dir, range(0, 40))
    assert P.span_table_build(spark, scratch_dir).count() == 80
    path = table_location(spark, scratch_dir, "spans")
    december = lambda: {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{path}/rows/*/month=2026-12/*.parquet")}
    before = december()
    _deliver(spark, scratch_dir, range(35, 45))  # some of them a second time
    assert P.span_table_build(spark, scratch_dir).groupBy("source").count().orderBy("source").collect() == [("post", 45), ("record", 45)]
    assert december() == before
    assert P.span_table_build(spark, scratch_dir).count() == 90
    assert P.stored_spans(spark, scratch_dir, ["2026-12"]).count() == 62


def test_a_run_that_dies_leaves_the_old_version(spark, scratch_dir, monkeypatch):
    path = f"{scratch_dir}/table"
    rows = lambda *x: spark.createDataFrame(list(x), "k int, v string")
    assert versions.read_parts(spark, path) is None
    versions.replace_parts(spark, path, rows((1, "a"), (2, "b")), "k", [1, 2])
    with monkeypatch.context() as patch:
        patch.setattr(versions, "_use", lambda *_: (_ for _ in ()).throw(RuntimeError("killed")))
        with pytest.raises(RuntimeError):
            versions.replace_parts(spark, path, rows((1, "lost"), (1, "lost too")), "k", [1, 2])
    content = lambda: sorted(tuple(r) for r in versions.read_parts(spark, path).collect())
    assert content() == [(1, "a"), (2, "b")]
    # Part 2 becomes empty, and part 3 is new; what the dead run wrote does not come back.
    versions.replace_parts(spark, path, rows((1, "c"), (3, "d")), "k", [1, 2, 3])
    assert content() == [(1, "c"), (3, "d")]
    # New rows may depend on the old ones, and no more than two versions are kept.
    for _ in range(4):
        versions.replace_parts(spark, path, versions.read_parts(spark, path, [1]).withColumn("v", F.concat("v", F.lit("!"))), "k", [1])
    assert content() == [(1, "c!!!!"), (3, "d")]
    assert len(glob.glob(f"{path}/rows/*/k=1")) == 2
