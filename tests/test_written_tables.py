"""The tables jobs promise to write exist, with the layout and contents they should have."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from agentlens.plans import lifecycle, spans
from agentlens.sources.tables import output_path


def _partitions(path: str, column: str) -> set[str]:
    return {os.path.basename(p).split("=", 1)[1] for p in glob.glob(os.path.join(path, f"{column}=*"))}


def test_span_tables_and_side_outputs(spark, sf01):
    stored = spans.observations_build(spark, sf01)
    assert _partitions(output_path(spark, sf01, "observations"), "month")
    assert stored.count() == stored.select("trace_id", "span_id", "start_time").distinct().count()
    posted = lifecycle.span_post_ingest(spark, sf01)
    rejects = spark.read.parquet(output_path(spark, sf01, "span_post_rejects"))
    counts = spark.read.parquet(output_path(spark, sf01, "span_post_counts"))
    assert rejects.columns == ["post_id", "received_at", "reason"] and rejects.count() > 0
    assert counts.agg(F.sum("span_count")).collect()[0][0] == posted.count()
    envelopes = lifecycle.span_export(spark, sf01)
    lines = spark.read.text(output_path(spark, sf01, "span_export") + "/lines")
    assert lines.count() == envelopes.count()
