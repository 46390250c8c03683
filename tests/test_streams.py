"""Every stream equals its batch form over input split into files, across a restart."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest

from agentlens.plans import containment, spans, streams
from tests.oracle import assert_same_frames

STATIC = ["canaries", "tool_schemas"]


def _stage(src_dir: str, table: str, order: list[str], parts: int = 3) -> tuple[str, list[str]]:
    """A data folder where ``table`` is a folder of ``parts`` files in time order.

    Returns the folder and the held-back file names (all but the first part),
    so a test can release them one run at a time.
    """
    folder = tempfile.mkdtemp(prefix="agentlens-stream-")
    for name in STATIC:
        shutil.copy(os.path.join(src_dir, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    data = pq.read_table(os.path.join(src_dir, f"{table}.parquet")).sort_by([(c, "ascending") for c in order])
    target = os.path.join(folder, f"{table}.parquet")
    os.makedirs(target)
    hold = os.path.join(folder, "_held")
    os.makedirs(hold)
    size = -(-data.num_rows // parts)
    held = []
    for i in range(parts):
        name = f"part-{i:05d}.parquet"
        pq.write_table(data.slice(i * size, size), os.path.join(hold if i else target, name))
        if i:
            held.append(name)
    return folder, held


def _release(folder: str, table: str, name: str) -> None:
    os.replace(os.path.join(folder, "_held", name), os.path.join(folder, f"{table}.parquet", name))


@pytest.fixture()
def fresh_storage(spark):
    previous = spark.conf.get("agentlens.storage", None)
    spark.conf.set("agentlens.storage", tempfile.mkdtemp(prefix="agentlens-storage-"))
    yield
    if previous:
        spark.conf.set("agentlens.storage", previous)
    else:
        spark.conf.unset("agentlens.storage")


def test_watchdog_stream_with_late_rows(spark, sf01, fresh_storage):
    # Files are cut by seq, so some rows arrive after rows with later ts.
    folder, held = _stage(sf01, "watchdog_log", ["seq"])
    streams.stream_watchdog(spark, folder)
    for name in held:
        _release(folder, "watchdog_log", name)
        result = streams.stream_watchdog(spark, folder)
    log = spark.read.parquet(os.path.join(folder, "watchdog_log.parquet"))
    as_of = log.agg({"ts": "max"}).collect()[0][0]
    from agentlens.operators.watchdog import watchdog_containment
    from agentlens.functions.time import UTC

    expected = watchdog_containment(log, as_of=as_of.replace(tzinfo=UTC))
    assert_same_frames(result, expected)


def test_span_assembly_stream(spark, sf01, fresh_storage):
    folder, held = _stage(sf01, "span_records", ["ts", "seq"])
    streams.stream_span_assemble(spark, folder)
    for name in held:
        _release(folder, "span_records", name)
        result = streams.stream_span_assemble(spark, folder)
    from agentlens.streaming.assemble import bounded_assemble
    from agentlens.sources.tables import read_table

    expected = bounded_assemble(read_table(spark, folder, "span_records"))
    assert_same_frames(result, expected)
    assert result.count() == result.select("span_id").distinct().count()


def _stage_interleaved(src_dir: str, table: str, parts: int) -> tuple[str, list[str]]:
    """Like ``_stage`` but file i holds the rows with seq % parts == i, so every file spans the whole time range."""
    import pyarrow.compute as pc

    folder = tempfile.mkdtemp(prefix="agentlens-stream-")
    data = pq.read_table(os.path.join(src_dir, f"{table}.parquet"))
    target = os.path.join(folder, f"{table}.parquet")
    os.makedirs(target)
    hold = os.path.join(folder, "_held")
    os.makedirs(hold)
    held = []
    for i in range(parts):
        name = f"part-{i:05d}.parquet"
        chunk = data.filter(pc.equal(pc.bit_wise_and(data["seq"], parts - 1), i))
        pq.write_table(chunk, os.path.join(hold if i else target, name))
        if i:
            held.append(name)
    return folder, held


def test_span_assembly_keeps_late_records(spark, fresh_storage):
    """An end that arrives hours late, and a lower-seq end after a higher one, decide their spans."""
    from agentlens.sources.schemas import SCHEMAS
    from agentlens.streaming.assemble import read_assembled, stream_span_assemble

    folder = tempfile.mkdtemp(prefix="agentlens-stream-")

    def arrive(*records):
        rows = [{"seq": seq, "ts": dt.datetime(2026, 12, 1, hour), "record_type": kind, "span_id": span, "status": status}
                for seq, hour, kind, span, status in records]
        full = [tuple(row.get(name) for name in SCHEMAS["span_records"].fieldNames()) for row in rows]
        spark.createDataFrame(full, SCHEMAS["span_records"]).coalesce(1).write.mode("append").parquet(f"{folder}/span_records.parquet")
        output = stream_span_assemble(spark, folder)
        return [{r.span_id: (r.status, r.end_time and r.end_time.hour) for r in read_assembled(spark, output, at_end=end).collect()} for end in (False, True)]

    held, whole = arrive((1, 1, "start", "a", None), (2, 6, "start", "b", None), (5, 6, "end", "b", "OK"), (6, 6, "start", "c", None))
    assert held == {"b": ("OK", 6)} and whole == held | {"a": ("OK", None), "c": ("OK", None)}
    held, _ = arrive((9, 12, "start", "d", None))
    assert held == {"a": ("OK", None), "b": ("OK", 6)}
    held, _ = arrive((3, 2, "end", "a", "ERROR"), (4, 7, "end", "b", "ERROR"))
    assert held == {"a": ("ERROR", 2), "b": ("ERROR", 7)}


@pytest.mark.parametrize("table", ["watchdog_log", "containment_log"])
def test_order_dependent_streams_with_interleaved_files(spark, sf01, fresh_storage, table):
    folder, held = _stage_interleaved(sf01, table, 4)
    job = streams.stream_watchdog if table == "watchdog_log" else streams.stream_containment
    job(spark, folder)
    for name in held:
        _release(folder, table, name)
        result = job(spark, folder)
    log = spark.read.parquet(os.path.join(folder, f"{table}.parquet"))
    if table == "watchdog_log":
        from agentlens.functions.time import UTC
        from agentlens.operators.watchdog import watchdog_containment

        as_of = log.agg({"ts": "max"}).collect()[0][0].replace(tzinfo=UTC)
        expected = watchdog_containment(log, as_of=as_of)
    else:
        expected = containment.contained_agents(spark, folder)
    assert_same_frames(result, expected)


def test_watchdog_stream_matches_its_statement(spark, sf01, fresh_storage):
    from agentlens.plans import containment_sql
    from tests.oracle import assert_same, duckdb_over

    assert_same(streams.stream_watchdog(spark, sf01), duckdb_over(sf01), containment_sql.STREAM_WATCHDOG_SQL)
