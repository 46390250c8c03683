"""Toxicity, filter interactions and periodic runs on made-up rows, against brute force or held-out labels."""

from __future__ import annotations

import random
from itertools import permutations

import numpy as np
from pyspark.sql import functions as F

from agentlens.llm import filter_audit, periodic_runs, toxicity


def _prose(draw: random.Random, words: int) -> list[str]:
    return ["".join(draw.choice(["ka", "lo", "mi", "ter", "un", "so"]) for _ in range(3)) for _ in range(words)]


def test_toxic_texts_are_found_by_words_and_their_forms(spark):
    # Made-up abuse; the held-out texts use forms that no labelled text has.
    draw = random.Random(4)
    rows, labels = [], []
    for k in range(600):
        words, toxic = _prose(draw, 60), k % 5 == 0
        for _ in range(4 * toxic):
            words.insert(draw.randrange(50), draw.choice(["blorfig", "zwackel"]) + (draw.choice(["", "s", "en"]) if k < 450 else "ish"))
        rows.append((k, " ".join(words), "x"))
        labels.append((k, int(toxic)))
    odd = [(600, None, "x"), (601, "", "x"), (602, " \n", "x"), (None, rows[0][1], "x"), (0, rows[0][1], "x"), (603, "ka" * 50_000, "x")]
    documents = spark.createDataFrame(rows + odd, "doc_id long, text string, score string")
    marks = spark.createDataFrame(labels + [(600, 1), (601, None), (None, 1), (5, 7)], "doc_id long, toxic int")
    got = toxicity.score_toxicity(documents, marks, F.col("doc_id") < 450).collect()
    assert len(got) == len(rows) + len(odd) and all(0 <= r.score <= 1 for r in got)
    unseen = [(r.score >= 0.3, r.doc_id % 5 == 0) for r in got if r.doc_id and 450 <= r.doc_id < 600]
    assert sum(found == toxic for found, toxic in unseen) >= 0.95 * len(unseen)
    assert len({r.score for r in got if r.doc_id in (600, 601, 602)}) == 1


def test_toxicity_without_labels_of_both_classes(spark):
    documents = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    for marks in ([], [(1, 0)]):
        labels = spark.createDataFrame(marks, "doc_id long, toxic int")
        assert [r.score < 0.01 or not marks for r in toxicity.score_toxicity(documents, labels, F.lit(True)).collect()] == [True, True]
    assert toxicity.score_toxicity(documents.limit(0), labels, F.lit(True)).count() == 0


def _failed(text: str) -> set[str]:
    words = text.split()
    tests = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
             "C": 100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text), "D": any(c in "#$%&*|" for c in text)}
    return {name for name, fails in tests.items() if fails}


def test_filter_audit_equals_every_order_in_turn(spark):
    draw = random.Random(9)
    rows = []
    for k in range(80):
        words = _prose(draw, draw.choice([10, 49, 50, 70]))
        words = words[:20] * 3 if k % 7 == 0 else words
        text = " ".join(words) + draw.choice(["", " #", " |"])
        text = draw.choice([text, text, text.upper(), rows[-1][1] if rows else text])
        rows.append((k, text, draw.choice(["a", "b", None, ""]), "x"))
    rows += [(80, None, "a", "x"), (81, "", "b", "x"), (82, " \t ", "b", "x")]
    labels = [(k, draw.choice([0, 1, None]), draw.choice([0, 1])) for k in range(0, 80, 2)] + [(2, 1, 1), (None, 1, 1)]
    marks = {k: (any(a == 1 for i, a, _ in labels if i == k), any(b == 1 for i, _, b in labels if i == k)) for k in range(83)}

    first, parts = {}, {}
    for k, text, part, _ in rows:
        copy = {"E"} if first.setdefault(text or "", k) < k else set()
        parts.setdefault(part or "", []).append((_failed(text or "") | copy, *marks[k]))
    expected = {}
    for part, documents in parts.items():
        total = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = documents
            for step, name in enumerate(order, 1):
                removed, left = [d for d in left if name in d[0]], [d for d in left if name not in d[0]]
                total[name] += len(removed)
                expected[part, order, step] = [
                    len(left), len(removed), sum(name in d[0] for d in documents) - len(removed), sum(d[0] == {name} for d in documents),
                    sum(d[1] for d in removed), sum(d[2] for d in removed)]
        for (own, order, step), figures in expected.items():
            if own == part:
                figures.append(total[order[step - 1]])

    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, part string")
    report = filter_audit.audit_filters(documents, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    assert {(r.part, r.filter_order, r.step): list(r)[3:] for r in report.collect()} == expected
    assert filter_audit.audit_filters(documents.limit(0), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).count() == 0


def test_packed_counters_do_not_overflow():
    # Far more documents than 32 bits can count, all of which fail every filter.
    many, mask = 2**40 + 3, 31
    sums = filter_audit._sums({"x": many * filter_audit.packed_outcomes(mask)}).to_pylist()[0]
    fields = np.frombuffer(sums["sums"], dtype="<u8")
    assert fields[0] == many and set(fields[1 : 1 + filter_audit.STEPS].tolist()) == {0, many} and not fields[1 + filter_audit.STEPS :].any()


def _brute_runs(words: list, least: int, periods: int) -> list[tuple[int, int, int]]:
    found = {}
    for q in range(1, len(words)):
        start = None
        for i in range(len(words) - q + 1):
            equal = i + q < len(words) and words[i] == words[i + q]
            if equal and start is None:
                start = i
            if not equal and start is not None:
                if i + q - start >= max(least, periods * q):
                    found.setdefault((start, i + q - start), q)
                start = None
    return sorted(((a, n, q) for (a, n), q in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_equal_brute_force():
    draw = random.Random(2)
    for _ in range(1500):
        words = [draw.randrange(draw.randint(1, 4)) for _ in range(draw.randint(0, 50))]
        for least, periods in ((2, 2), (6, 3)):
            got = periodic_runs.runs_of(np.array(words, dtype=np.int64), least, periods)
            assert [tuple(run) for run in got.tolist()] == _brute_runs(words, least, periods)


def test_documents_with_runs_collapse_to_one_period(spark):
    draw = random.Random(7)
    texts = [None, "", " \n ", "a " * 23, "a " * 24, "word x " * 5000]
    for _ in range(60):
        words = _prose(draw, draw.randint(20, 90))
        for _ in range(draw.randint(1, 3)):
            at, period = draw.randrange(len(words)), draw.randint(1, 12)
            words[at:at] = (_prose(draw, period) * 9)[: draw.randint(20, 9 * period + 20)]
        texts.append(draw.choice([" ", "\n", "  "]).join(words))
    documents = spark.createDataFrame([(k, text, 1) for k, text in enumerate(texts)] + [(None, "a " * 30, 1)], "doc_id long, text string, runs int")
    got = {r.doc_id: r for r in periodic_runs.find_runs(documents).collect()}
    assert len(got) == len(texts) + 1 and len(got[None].runs) == 1
    for k, text in enumerate(texts):
        words = [w for w in (text or "").replace("\n", " ").split(" ") if w]
        runs = _brute_runs(words, 24, 3)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(run) for run in got[k].runs] == runs
        assert got[k].collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
    report = {r.doc_id: r for r in periodic_runs.run_report(documents).collect()}
    assert (report[4].start, report[4].length, report[4].period, report[4].exponent_milli) == (0, 24, 1, 24000)
    assert report[0].n_runs == 0 and report[0].period is None
