"""Licence notices and whole licence texts in documents, found by MinHash over windows and checked by containment.

Templates and texts are runs of five words. For templates of up to s runs the
text is cut into windows of 2s runs that overlap by half, so that some window
holds the whole notice. Of 16 MinHash values, one per band, at least one agrees
with probability 0.999 when a window holds four fifths of a template. A match
needs that containment exactly. Licences quote each other and differ in a version
number, so one counts only if it holds words that no better match has. DataFrame functions only.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from agentlens.llm.groups import once

RUN_WORDS = 5
CONTAINMENT = 0.8
#: Bijections of a run's hash, one per band.
MASKS = [k * 0x9E3779B97F4A7C15 % 2**64 - 2**63 for k in range(1, 17)]

#: Notices by SPDX identifier, as their licences or stewards word them.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    *((f"{short}-{version}", f"GNU {name} as published by the Free Software Foundation{form} version {version.removesuffix('.0')} of the License")
      for short, name, versions in (
          ("GPL", "General Public License", ("1.0", "2.0", "3.0")), ("LGPL", "Library General Public License", ("2.0",)),
          ("LGPL", "Lesser General Public License", ("2.1", "3.0")), ("AGPL", "Affero General Public License", ("3.0",)))
      for version in versions for form in (", either", ",")),
    *((f"{short}-{version}", f"This work is licensed under the GNU {name}, version {version.removesuffix('.0')}.")
      for short, name, version in (
          ("GPL", "General Public License", "2.0"), ("LGPL", "Lesser General Public License", "2.1"),
          ("LGPL", "Lesser General Public License", "3.0"), ("AGPL", "Affero General Public License", "3.0"))),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
]


def templates() -> list[tuple[str, str]]:
    """``NOTICES`` and the whole texts stored beside this module."""
    texts = sorted((files("agentlens.llm") / "license_texts").iterdir(), key=lambda file: file.name)
    return NOTICES + [(file.name.removesuffix(".txt"), file.read_text(encoding="utf-8")) for file in texts]


def _with_runs(table: DataFrame, key: str) -> DataFrame:
    """``key`` and ``runs``: hashes of the runs of words in lower case, without punctuation; a text of fewer words is one run."""
    words = table.select(key, once(F.split(F.trim(F.regexp_replace(F.lower("text"), r"[^\p{L}\p{N}]+", " ")), " ")).alias("words"))
    last = F.greatest(F.size("words") - RUN_WORDS + 1, F.lit(1))
    runs = F.transform(F.sequence(F.lit(0), last - 1), lambda i: F.xxhash64(*(F.get("words", i + k) for k in range(RUN_WORDS))))
    return words.where(F.col("words").isNotNull() & (F.col("words")[0] != "")).select(key, once(runs).alias("runs"))


def _minima(runs: str) -> Column:
    return F.transform(F.array(*map(F.lit, MASKS)), lambda m: F.array_min(F.transform(runs, lambda x: x.bitwiseXOR(m))))


def find_licenses(documents: DataFrame, notices: list[tuple[str, str]] | None = None) -> DataFrame:
    """One row ``doc_id, license, containment, first_run`` per document and licence found in it.

    ``containment`` is the largest share of a notice's five-word runs that one
    window of the text holds, at least ``CONTAINMENT``; ``first_run`` is where the
    first such window starts, in words. Of templates that match the same words the best one
    names the licence. ``notices`` defaults to ``templates()``. Null texts and texts without words hold no
    licence; rows with a null id are left out and repeated rows count once. Only
    ``doc_id`` and ``text`` are read. An empty table gives an empty result.
    """
    spark = documents.sparkSession
    wanted = (
        _with_runs(spark.createDataFrame(templates() if notices is None else notices, "license string, text string"), "license")
        .select("license", F.array_distinct("runs").alias("notice"))
        .withColumn("reach", F.pow(F.lit(2), F.ceil(F.log2(F.size("notice")))).cast("int"))
        .withColumn("minima", _minima("notice"))
    )
    # The notices are a short list given by the caller, so their values can stand in the plan.
    known = wanted.collect()
    starts = sorted({value ^ mask for row in known for value, mask in zip(row.minima, MASKS)})
    # A band can only agree where the text has the run that gives a notice its minimum.
    texts = _with_runs(documents.where("doc_id is not null"), "doc_id").where(
        F.arrays_overlap("runs", F.array(*map(F.lit, starts)).cast("array<bigint>")))
    by_reach = {reach: sorted({v ^ m for row in known if row.reach == reach for v, m in zip(row.minima, MASKS)}) for reach in sorted({row.reach for row in known})}
    reaches = F.array_compact(F.array(*(
        F.when(F.arrays_overlap("runs", F.array(*map(F.lit, own)).cast("array<bigint>")), reach) for reach, own in by_reach.items())))
    windows = (
        texts.withColumn("reach", F.explode(reaches)).withColumn("at", F.explode(F.sequence(F.lit(1), F.size("runs"), F.col("reach"))))
        .select("doc_id", "reach", "at", F.slice("runs", F.col("at"), 2 * F.col("reach")).alias("held"))
    )
    bands = windows.select("*", F.posexplode(_minima("held")).alias("band", "value"))
    keys = F.broadcast(wanted.select("license", "notice", "reach", F.posexplode("minima").alias("band", "value")))
    found = (
        bands.join(keys, ["reach", "band", "value"]).withColumn("own", once(F.array_intersect("notice", "held")))
        .withColumn("containment", F.size("own") / F.size("notice")).where(F.col("containment") >= CONTAINMENT)
        # What the text has of a template, less what it lacks.
        .withColumn("fit", 2 * F.size("own") - F.size("notice"))
        .groupBy("doc_id", "license", F.xxhash64("notice").alias("template"))
        .agg(F.max("containment").alias("containment"), F.min("at").alias("first_run"), F.max_by("own", "fit").alias("own"), F.max("fit").alias("fit"))
    )
    # A document matches at most every template once.
    every = found.groupBy("doc_id").agg(F.collect_list(F.struct("license", "containment", "first_run", "own", "fit")).alias("every"))

    def counts(match: Column) -> Column:
        better = F.filter("every", lambda other: (other["license"] != match["license"]) & (other["fit"] > match["fit"]))
        return F.size(F.array_except(match["own"], F.flatten(F.transform(better, lambda other: other["own"])))) > 0

    return (
        every.select("doc_id", F.explode(F.filter("every", counts)).alias("match")).groupBy("doc_id", F.col("match.license").alias("license"))
        .agg(F.max("match.containment").alias("containment"), F.min("match.first_run").alias("first_run"))
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices found in the documents."""
    return find_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
