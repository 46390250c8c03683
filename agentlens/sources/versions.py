"""Stored tables whose parts are replaced without a moment in which rows are missing.

Every part of such a table, for instance a month, has two places. New rows go to the
place that is not in use. Then one small file, replaced in a single step, names
the places that are. A run that dies before that step leaves the table as
it was, and the next one writes over what it left behind. Parts that a run does not
touch keep their files. A table takes room for two versions of each part at most, and a
reader may go on with the version it opened until the part is replaced twice.

The single step is a rename that replaces its target, which the file systems of
clusters and of single machines offer; an object store needs a layer that does.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Part of a table that is replaced as a whole.
WHOLE = "whole"


def _pointer(spark: SparkSession, path: str):
    target = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/in_use.json")
    return target, target.getFileSystem(spark._jsc.hadoopConfiguration())


def parts_in_use(spark: SparkSession, path: str) -> dict:
    """``schema``, ``by`` and ``parts``: per part its ``place`` and the ``note`` it was stored with. Empty before the first run."""
    target, files = _pointer(spark, path)
    if not files.exists(target):
        return {"parts": {}}
    stream = files.open(target)
    try:
        return json.loads(spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def _use(spark: SparkSession, path: str, state: dict) -> None:
    target, files = _pointer(spark, path)
    staged = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/in_use.json.next")
    stream = files.create(staged, True)
    stream.write(bytearray(json.dumps(state).encode()))
    stream.close()
    rename = spark._jvm.org.apache.hadoop.fs.Options.Rename
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    spark._jvm.org.apache.hadoop.fs.FileContext.getFileContext(files.getUri(), spark._jsc.hadoopConfiguration()).rename(staged, target, options)


def read_parts(spark: SparkSession, path: str, only: Iterable | None = None) -> DataFrame | None:
    """The stored table, or some of its parts; None before the first run."""
    state = parts_in_use(spark, path)
    if "schema" not in state:
        return None
    schema, by = StructType.fromJson(state["schema"]), state["by"]
    wanted = None if only is None else {str(part) for part in only}
    folders = [f"{path}/rows/_place={held['place']}/{by}={part}" for part, held in state["parts"].items() if wanted is None or part in wanted]
    if not folders:
        return spark.createDataFrame([], schema)
    stored = StructType(schema.fields).add("_row", "boolean")
    return spark.read.schema(stored).option("basePath", f"{path}/rows").parquet(*folders).where("_row").select(*schema.names)


def replace_parts(
    spark: SparkSession, path: str, rows: DataFrame, by: str, touched: Iterable, notes: Mapping[str, str] | None = None,
    sort_by: Iterable[str] = (), whole_table: bool = False,
) -> None:
    """Store ``rows`` as the new content of the ``touched`` parts, values of the column ``by`` that are simple texts or numbers.

    A touched part without rows is empty afterwards. ``notes`` are kept with the
    parts. With ``whole_table`` all parts that are not in ``notes`` go.
    """
    state, notes = parts_in_use(spark, path), notes or {}
    touched = sorted({str(part) for part in touched})
    places = {part: "b" if state["parts"].get(part, {}).get("place") == "a" else "a" for part in touched}
    if touched:
        # One more row, which no reader sees, clears the place of a part that has become empty.
        markers = spark.createDataFrame([(part,) for part in touched], "part string").select(F.col("part").cast(rows.schema[by].dataType).alias(by), F.lit(False).alias("_row"))
        marked = rows.withColumn("_row", F.lit(True)).unionByName(markers, allowMissingColumns=True)
        second = [part for part, place in places.items() if place == "b"]
        placed = marked.withColumn("_place", F.when(F.col(by).cast("string").isin(second), "b").otherwise("a"))
        (placed.sortWithinPartitions("_place", by, *sort_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("_place", by).parquet(f"{path}/rows"))
    kept = {part: held for part, held in state["parts"].items() if part in notes or not whole_table}
    kept |= {part: {"place": place, "note": notes.get(part)} for part, place in places.items()}
    _use(spark, path, {"schema": json.loads(rows.schema.json()), "by": by, "parts": kept})


def read_whole(spark: SparkSession, path: str) -> DataFrame | None:
    """A table stored by ``replace_whole``; None before the first run."""
    stored = read_parts(spark, path)
    return None if stored is None else stored.drop("_part")


def replace_whole(spark: SparkSession, path: str, rows: DataFrame, sort_by: Iterable[str] = ()) -> None:
    """Store ``rows`` in place of the whole table. ``rows`` may depend on what it holds now."""
    replace_parts(spark, path, rows.withColumn("_part", F.lit(WHOLE)), "_part", [WHOLE], sort_by=sort_by)
