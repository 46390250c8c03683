"""Corpus operators on small made-up rows, against brute force or by round trip."""

from __future__ import annotations

import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from agentlens.llm import benchmark_leaks, groups, language_id, licenses, near_duplicates, personal_data
from agentlens.llm import repeated_passages, sampled_pieces, token_counts, vector_search
from agentlens.llm.vocabulary import Vocabulary, default_model

SCHEMA = "doc_id long, text string, lang string, class_id long, pieces string"


def _prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice(["ka", "lo", "mi", "ter", "un"]) for _ in range(3)) for _ in range(words))


@pytest.fixture(scope="module")
def documents(spark):
    """Copies, near copies, a shared passage, null, empty, short and long texts, and columns whose names clash with results."""
    base, passage = _prose(1, 120), _prose(2, 60)
    near = base.split()
    near[60] = "changed"
    texts = [base, base, " ".join(near), _prose(3, 30) + " " + passage, _prose(4, 30) + " " + passage, None, "", " \n\t", "one two", "one two", _prose(5, 9000)]
    return spark.createDataFrame([(k, text, "xx", 7, "p") for k, text in enumerate(texts)], SCHEMA)


def test_near_duplicates(documents):
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(documents).collect()}
    assert got == {0: 0, 1: 0, 2: 0, 3: 3, 4: 4, 5: 5, 6: 6, 7: 7, 8: 8, 9: 8, 10: 10}


def test_near_duplicates_equal_brute_force(spark):
    # Made-up families: many copies with changes of their own, some just above and most just below the threshold.
    draw, texts = random.Random(11), []
    for family in range(4):
        base = _prose(50 + family, 120).split()
        for _ in range(40):
            words = list(base)
            for _ in range(draw.randint(0, 4)):
                words[draw.randrange(len(words))] = f"w{draw.randrange(10**6)}"
            texts.append(" ".join(words))
    sets = [{(tuple(w[k : k + 5]), w[:k].count(None)) for k in range(len(w) - 4)} for w in (text.split() for text in texts)]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    got = near_duplicates.near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(set(group)) > 8 and {r.doc_id: r.class_id for r in got} == dict(enumerate(group))


def test_repeated_passages(documents):
    texts = {r.doc_id: (r.text or "").split() for r in documents.collect()}
    seen, expected = set(), {}
    for doc_id, words in sorted(texts.items()):
        own = [tuple(words[k : k + 50]) for k in range(len(words) - 49)]
        gone = {place for k, window in enumerate(own) if window in seen for place in range(k, k + 50)}
        seen.update(own)
        expected[doc_id] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in repeated_passages.remove_repeated_passages(documents).collect()}
    assert got == expected


def test_components_leave_no_shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    files = lambda: {name for name in disk.getAllFiles().mkString("\n").split("\n") if "shuffle_" in name and name.endswith(".data")}
    before = files()
    links = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + F.when(F.col("id") % 10 == 9, 0).otherwise(1)).alias("b"))
    found = groups.components(links)
    for _ in range(50):  # files are removed in the background
        if len(files() - before) <= 10:
            break
        time.sleep(0.2)
    # What is left are the sums by which the end is found, one row a task.
    assert len(files() - before) <= 10
    assert {(r.id, r.group) for r in found.collect()} == {(n, n - n % 10) for n in range(300)}


def test_rare_runs_find_every_similar_pair(spark):
    # Sets of made-up runs around one template, so that many pairs lie just above and just below the threshold.
    chance = random.Random(5)
    sets = {i: sorted({*range(chance.randint(8, 20)), *(chance.randint(100, 110) for _ in range(chance.randint(0, 5)))}) for i in range(80)}
    runs = spark.createDataFrame(list(sets.items()), "id long, runs array<long>")
    apart = spark.createDataFrame([(0, i, i) for i in sets], "bucket long, id long, label long")
    found = {(r.a, r.b) for r in groups.pairs_by_rare_runs(apart, runs, 0.8).collect()}
    similar = {(a, b) for a in sets for b in sets if a < b and len({*sets[a]} & {*sets[b]}) >= 0.8 * len({*sets[a]} | {*sets[b]})}
    assert similar and similar <= found


def test_stored_steps_leave_no_shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    files = lambda: {name for name in disk.getAllFiles().mkString("\n").split("\n") if "shuffle_" in name}
    before = files()
    stored = groups.stored_table(spark.range(5000).groupBy((F.col("id") % 500).alias("k")).count())
    for _ in range(50):  # files are removed in the background
        if files() <= before:
            break
        time.sleep(0.2)
    assert files() <= before
    assert stored.where("count = 10").count() == 500


def test_rare_runs_drop_unlike_pairs_where_they_are_found(spark):
    # Made-up sets of which all pairs are similar; only those of one colour may come out.
    runs = spark.createDataFrame([(i, list(range(20)), i % 2) for i in range(6)], "id long, runs array<long>, colour int")
    apart = spark.createDataFrame([(0, i, i) for i in range(6)], "bucket long, id long, label long")
    found = groups.pairs_by_rare_runs(apart, runs, 0.8, lambda x, y: F.col(f"{x}.colour") == F.col(f"{y}.colour"))
    assert {(r.a, r.b) for r in found.collect()} == {(0, 2), (0, 4), (2, 4), (1, 3), (1, 5), (3, 5)}


def test_benchmark_leaks(spark):
    item = "A train travels 60 km in 2 hours and then another 60 km in 3 hours so how fast was it"
    texts = ["we ask. " + item + " thanks", item.replace("60", "85"), item.replace("60", "85", 1), "nothing of the kind", None, ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id long, text string")
    # The third text gives 60 two values, so its slots are not consistent.
    got = {(r.doc_id, r.item_id): r.n_changed for r in benchmark_leaks.find_leaks(rows, items).collect()}
    assert got == {(0, 1): 0, (1, 1): 1}
    assert benchmark_leaks.find_leaks(rows, items.limit(0)).count() == 0


def test_benchmark_leaks_behind_headings_and_with_longer_names(spark):
    # Made-up questions.
    short = "What is the largest planet that goes around our sun"
    long = "A pilot flies from Paris to the coast and back again before noon so how far is it"
    texts = ["Question\n" + short, short + " Answer Jupiter", long.replace("Paris", "New York"), long.replace("Paris", "Rio de Janeiro"), "What is the largest number"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, short), (2, long), (3, "What is Love")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.n_changed for r in benchmark_leaks.find_leaks(rows, items).collect()}
    assert got == {(0, 1): 0, (1, 1): 0, (2, 2): 1, (3, 2): 1}


def test_number_tables_and_single_words_are_no_leaks(spark):
    # Made-up items: numbers only, and a single word.
    numbers = " ".join(str(n) for n in range(100, 1300, 93))
    texts = [" ".join(str(7 * n) for n in range(60)), f"sums {numbers} end", "yes we can do this", "Is it so?\nyes.\nGood", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, numbers), (2, "yes")], "item_id long, text string")
    assert {(r.doc_id, r.item_id, r.n_changed) for r in benchmark_leaks.find_leaks(rows, items).collect()} == {(1, 1, 0), (3, 2, 0)}


def test_line_stage_drops_documents_of_which_nothing_is_left(spark):
    rows = spark.createDataFrame([(1, "one line of some words", 22), (2, "one line of some words\n\n\t\n", 26), (3, "\n", 1), (4, None, None)], "doc_id long, text string, n_chars long")
    assert {r.doc_id for r in corpus_pipeline.distinct_lines(spark, rows, "").collect()} == {1, 3, 4}


def test_personal_data(spark):
    texts = ["mail a.b@c.de or 10.0.0.1, not 300.1.1.1", "card 4111 1111 1111 1111 call +1 (415) 555-2671", None, ""] + ["Contact: Dr. Anna Schmidt"] * 5
    got = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [[tuple(s) for s in r.fixed] for r in got[:4]] == [[("email", 5, 13), ("ip", 17, 25)], [("card", 5, 24), ("phone", 30, 47)], [], []]
    assert [tuple(s) for s in got[4].further] == [("person", 9, 25)]


def test_personal_data_without_cue_words(spark):
    # Made-up people and numbers among capitalised words that are no names; the second number is no valid one.
    texts = ["it was 219-09-9999 then", "it was 000-09-9999 then", "we saw Anna Schmidt there", "we saw Green Table there"] * 5 + ["we saw Green Table there, then Old House"] * 20
    got = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [[tuple(s) for s in r.further] for r in got[:20]] == [[("ssn", 7, 18)], [], [("person", 7, 19)], []] * 5


def test_pieces_round_trip(documents, spark):
    vocabulary = Vocabulary.load(default_model())
    odd = spark.createDataFrame([(99, "  two  spaces\n\ttabs ▁ 日本語 😀 \u0000 end ")], "doc_id long, text string")
    rows = documents.select("doc_id", "text").unionAll(odd)
    one = sampled_pieces.decode(sampled_pieces.encode(rows, vocabulary), vocabulary).collect()
    assert all(r.text == r.decoded for r in one)
    again = sampled_pieces.encode(rows.repartition(5), vocabulary, with_decoded=True).collect()
    assert {r.doc_id: r[1:] for r in again} == {r.doc_id: r[1:] for r in one}


def test_last_pipeline_stage_checks_its_pieces(documents, spark):
    rows = corpus_pipeline.to_pieces(spark, documents, "").collect()
    assert len(rows) == 11 and all(r.lossless and (r.pieces is None) == (r.text is None) for r in rows)


def test_token_counts_equal_the_tokenizer(documents):
    from tokenizers import Tokenizer, models

    vocabulary = Vocabulary.load(default_model())
    listed = [("<unk>", 0.0), *((text.replace(" ", "▁"), score) for text, _, score in vocabulary.pieces), *((f"<0x{k:02X}>", -1e9) for k in range(256))]
    tokenizer = Tokenizer(models.Unigram(listed, 0, True))
    texts = {r.doc_id: r.text for r in documents.collect()}
    got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(documents, vocabulary).collect()}
    assert got == {k: len(tokenizer.encode("▁" + text.replace(" ", "▁")).ids) if text else 0 for k, text in texts.items()}


def test_licenses(spark):
    texts = ["words before. Licensed under the Apache License, Version 2.0. and after", "no licence at all in this text", None, "", "Released under the MIT License."]
    got = {(r.doc_id, r.license) for r in licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert got == {(0, "Apache-2.0"), (4, "MIT")}


def test_best_template_names_the_license(spark):
    gnu = "under the terms of the GNU {} as published by the Free Software Foundation; either version {} of the License, or later"
    whole = dict(licenses.templates()[len(licenses.NOTICES):])
    expected = ["GPL-2.0", "GPL-3.0", "LGPL-2.1", "AGPL-3.0", "BSD-2-Clause", "BSD-3-Clause", "ISC", "GPL-2.0", "MIT"]
    texts = [gnu.format(*x) for x in (("General Public License", 2), ("General Public License", 3), ("Lesser General Public License", 2.1), ("Affero General Public License", 3))]
    texts += ["some words " + whole[name] for name in expected[4:]]
    got = licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in got) == list(enumerate(expected))


def test_languages_held_out(spark, sf01):
    documents = spark.read.parquet(f"{sf01}/documents.parquet")
    got = language_id.identify_languages(documents, ~language_id.held_out()).where("not learned").join(documents.select("doc_id", "lang"), "doc_id")
    assert got.where("lang = lang_pred").count() >= 0.98 * got.count()


def test_large_language_models_keep_every_count(spark):
    # Made-up languages, one with far fewer texts; a null id, a repeated row and texts without letters.
    draw = random.Random(8)
    speak = lambda parts: " ".join("".join(draw.choice(parts) for _ in range(3)) for _ in range(30))
    rows = [(k, speak(["ka", "lo", "mi", "ter"]), "big") for k in range(60)] + [(k, speak(["że", "ść", "wy", "mi"]), "small") for k in range(60, 64)]
    rows += [rows[0], (None, rows[61][1], "small"), (70, None, "big"), (71, "12 34", "big"), (72, "漢字 かな", None), (73, "\U00020000\U00020000", None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    whole, spread = (
        sorted(language_id.identify_languages(documents, F.lit(True), **limit).collect(), key=lambda r: (r.doc_id is None, r.doc_id or 0)) for limit in ({}, {"max_runs": 20}))
    assert [r.lang_pred for r in spread if r.doc_id and 60 <= r.doc_id < 64] == ["small"] * 4
    # The last text has letters, though none that a language was learned from.
    assert {r.doc_id: r.lang_pred == "und" for r in whole if r.doc_id and r.doc_id >= 70} == {70: True, 71: True, 72: False, 73: False}
    assert [(r.doc_id, r.lang_pred, r.rejected) for r in spread] == [(r.doc_id, r.lang_pred, r.rejected) for r in whole]
    assert [r.score for r in spread] == pytest.approx([r.score for r in whole], abs=1e-4)


def test_vector_search(spark):
    values = np.random.default_rng(3).normal(0, 0.2, (300, 8)).round(1)
    rows = [(k, [float(x) for x in v]) for k, v in enumerate(values)] + [(300, None), (301, [float("nan")] * 8)]
    got = vector_search.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 50 == 0, block_rows=64).collect()
    whole = np.floor(values.astype(np.float32).astype(float) * 256).astype(int)
    expected = set()
    for query in range(0, 300, 50):
        others = sorted((-int(whole[k] @ whole[query]), k) for k in range(300) if k != query)[:5]
        expected |= {(query, rank, k, -score) for rank, (score, k) in enumerate(others, 1)}
    assert {(r.query_id, r.rank, r.vec_id, r.score) for r in got} == expected
