"""The quality classifier's held-out accuracy, edited benchmark items, revisit records, and the whole pipeline."""

import os
import random
from datetime import datetime

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

import corpus_pipeline
from basketry.llm import decontamination, revisits
from basketry.llm.decontamination import ItemIndex, add_leaks, edits
from basketry.llm.jobs import held_out, quality_scores
from basketry.llm.quality_model import fit_quality_model, learn_quality
from basketry.llm.revisits import canonical_url, resolve_revisits


def test_held_out_accuracy(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter("quality is not null")
    rows = quality_scores(spark, folder).filter("held_out").join(labels, "doc_id").select("score", "predicted", "quality").collect()
    good = np.array([r.quality == 1 for r in rows])
    rank = np.array([r.score for r in rows]).argsort().argsort()
    assert (rank[good].mean() - (good.sum() - 1) / 2) / (~good).sum() > 0.97
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.93


def test_held_out_labels_teach_nothing(spark, data_dir, scratch):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet"))
    labels = spark.read.parquet(os.path.join(data_dir, "sf0.001", "labels.parquet"))
    for name, quality in (("as_given", F.col("quality")), ("flipped", F.when(held_out(), 1 - F.col("quality")).otherwise(F.col("quality")))):
        docs.write.parquet(f"{scratch}/{name}/documents.parquet")
        labels.withColumn("quality", quality).write.parquet(f"{scratch}/{name}/labels.parquet")
    scores = lambda name: quality_scores(spark, f"{scratch}/{name}").orderBy("doc_id").collect()
    assert scores("as_given") == scores("flipped")


def test_model_without_two_classes():
    assert fit_quality_model([], np.array([], bool)).score(b"any") == 0.5
    assert fit_quality_model([np.array([1], np.int32)] * 20, np.ones(20, bool)).score(b"") > 0.9


def test_repeated_documents_teach_once(spark):
    rows = [(i, f"{'good' if i % 2 else 'poor'} text {i}") for i in range(40)]
    labels = spark.createDataFrame([*((i, i % 2) for i in range(40)), (None, 1), (3, None)], "doc_id long, quality int")
    once, often = (learn_quality(spark.createDataFrame(r, "doc_id long, text string"), labels)
                   for r in (rows, rows + [rows[0]] * 500 + [(None, "good")]))
    assert np.array_equal(once.weights, often.weights) and once.score(b"good text") == often.score(b"good text") > 0.5


def plain_edits(item, words):
    row = list(range(len(words) + 1))
    for i, x in enumerate(item, 1):
        last, row[0] = row[:], i
        for j, y in enumerate(words, 1):
            row[j] = min(last[j] + 1, row[j - 1] + 1, last[j - 1] + (x != y))
    return min(row)


def test_edit_distance():
    rng = random.Random(2)
    for _ in range(500):
        item, words = ([rng.randrange(4) for _ in range(rng.randint(low, 40))] for low in (1, 0))
        masks = {w: sum(1 << i for i, v in enumerate(item) if v == w) for w in set(item)}
        assert edits(masks, len(item), words) == plain_edits(item, words)


def test_edited_items_are_found(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randint(2, 6)))
    items = [[word() for _ in range(rng.randint(12, 50))] for _ in range(60)]
    docs = []
    for i, item in enumerate(items):
        copy = list(item)
        for _ in range(i % 3 * len(item) // 20):
            copy[rng.randrange(len(copy))] = word()
        docs.append((i, " ".join([*(word() for _ in range(i)), *copy, word()]).upper()))
    docs += [(100, None), (101, ""), (102, " ".join(word() for _ in range(3000))), (103, " ".join(items[0][:len(items[0]) // 2]))]
    frame = spark.createDataFrame([(*d, "own") for d in docs], "doc_id long, text string, leaks string")
    benchmark = spark.createDataFrame([*((i, ", ".join(w)) for i, w in enumerate(items)), (98, None), (99, "...")], "item_id long, text string")
    found = {(r.doc_id, leak.item_id): leak for r in add_leaks(frame, benchmark).collect() for leak in r.leaks}
    assert set(found) <= {(i, i) for i in range(60)}
    assert all(found[i, i].start == i and found[i, i].edits == 0 for i in range(0, 60, 3))
    assert len(found) >= 57
    assert add_leaks(frame, benchmark.limit(0)).filter("size(leaks) > 0").count() == 0
    assert add_leaks(frame.limit(0), benchmark).count() == 0


def edited(rng, words, number, kind, word):
    """A copy with ``number`` words replaced, left out or added, or some of each."""
    copy = list(words)
    for _ in range(number):
        how, at = rng.choice(["replaced", "left out", "added"]) if kind == "mixed" else kind, rng.randrange(len(copy))
        copy[at:at + (how != "added")] = [] if how == "left out" else [word()]
    return copy


def test_no_copy_within_the_limit_is_lost():
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    items = [[word() for _ in range(n)] for n in (1, 4, 5, 9, 10, 14, 15, 59, 100, 120, 200, 300) for _ in range(4)]
    index = ItemIndex([" ".join(w) for w in items])
    for kind in ("mixed", "replaced", "left out", "added"):
        texts = [[word() for _ in range(7)] + edited(rng, w, len(w) // 5, kind, word) + [word()] for w in items]
        found = index.leaks([" ".join(t).encode() for t in texts])
        assert [i for i, leaks in enumerate(found) if i not in [item for item, _, _ in leaks]] == []


def test_best_place_of_each_item():
    rng = random.Random(6)
    items = [[rng.choice("abcdef") for _ in range(rng.randint(1, 24))] for _ in range(60)]
    texts = [[rng.choice("abcdef") for _ in range(rng.randint(0, 40))] for _ in range(60)]
    texts += [t[:9] + edited(rng, w, len(w) // 6, "mixed", lambda: "g") + t[9:] for t, w in zip(texts, items, strict=True)]
    found = ItemIndex([" ".join(w) for w in items]).leaks([" ".join(t).encode() for t in texts])
    for text, leaks in zip(texts, found, strict=True):
        places = [(i, *min((plain_edits(w, text[s:s + 2 * len(w)]), s) for s in range(len(text)))) for i, w in enumerate(items) if text]
        assert leaks == [(i, s, n) for i, n, s in places if n <= len(items[i]) // 5]


def test_one_block_of_items_at_a_time(spark, monkeypatch):
    items = [(i, " ".join(f"w{i}x{k}" for k in range(12))) for i in range(30)]
    benchmark = spark.createDataFrame([*items, items[4]], "item_id long, text string")
    texts = [None, "", items[3][1], items[3][1], *(f"a {a[1]} b {b[1]}" for a, b in zip(items, items[5:], strict=False))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    want = add_leaks(docs, benchmark).orderBy("doc_id").collect()
    made, broadcast = [], SparkContext.broadcast

    def only_one(context, value):
        assert not any(os.path.exists(b._path) for b in made)
        made.append(broadcast(context, value))
        return made[-1]

    monkeypatch.setattr(SparkContext, "broadcast", only_one)
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 500)
    found = add_leaks(docs, benchmark)
    assert len(made) > 2 and not os.path.exists(made[-1]._path)
    assert found.columns == ["doc_id", "text", "leaks"] and found.orderBy("doc_id").collect() == want


def test_revisits(spark):
    at = lambda day: datetime(2024, 1, day)
    tag = lambda value: [("ETag", value)]
    # Made-up archive records.
    rows = [
        ("a1", "http://x.org/p?b=2&a=1", at(1), "response", 200, [("ETag", "1"), ("Date", "d1"), ("Content-Length", "3")], "old"),
        ("a2", "https://X.org:443/p?a=1&b=2#f", at(2), "revisit", 304, [("etag", "W/1"), ("date", "d2"), ("content-length", "0")], None),
        ("a3", "http://x.org/p?a=1&b=2", at(3), "response", 200, tag("2"), "new"),
        ("a4", "http://x.org/p?a=1&b=2", at(4), "response", 404, None, "gone"),
        ("a5", "http://x.org/p?a=1&b=2", at(5), "revisit", 304, None, None),
        ("a6", "http://x.org/p?a=1&b=2", at(6), "revisit", 304, tag("1"), None),
        ("a6", "http://x.org/p?a=1&b=2", at(6), "revisit", 304, tag("1"), None),
        ("b1", "http://y.org", at(1), "revisit", 304, None, None),
        ("b2", None, at(1), "revisit", 304, None, None),
        ("b3", "http://y.org/", at(3), "response", 200, None, None),
    ]
    schema = "record_id string, url string, captured_at timestamp, kind string, status int, headers array<struct<name:string,value:string>>, payload string"
    captures = spark.createDataFrame(rows, schema)
    got = {r.record_id: r for r in resolve_revisits(captures).collect()}
    assert {k: (r.outcome, r.response_id, r.payload) for k, r in got.items()} == {
        "a2": ("resolved", "a1", "old"), "a5": ("resolved", "a3", "new"), "a6": ("changed", None, None),
        "b1": ("missing", None, None), "b2": ("missing", None, None),
    }
    assert {h.name: h.value for h in got["a2"].headers} == {"etag": "W/1", "date": "d2", "Content-Length": "3"}
    assert resolve_revisits(captures.limit(0)).count() == 0
    unnamed = captures.filter("record_id in ('a2', 'a5', 'b1')").withColumn("record_id", F.lit(None).cast("string"))
    rows = resolve_revisits(captures.union(unnamed)).collect()
    assert len(rows) == len(got) + 3
    assert sorted((r.url, r.outcome, r.payload) for r in rows if r.record_id is None) == sorted((got[k].url, "missing", None) for k in ("a2", "a5", "b1"))
    urls = spark.createDataFrame([("mailto:x",), ("HTTP://A.b:80?",)], "u string").select(canonical_url(F.col("u")))
    assert [r[0] for r in urls.collect()] == ["mailto:x", "a.b/"]


@pytest.mark.parametrize("per_task", [revisits.REVISITS_PER_TASK, 3])
def test_revisits_against_a_search(spark, monkeypatch, per_task):
    """Made-up captures of three addresses, one with most of them; ``per_task`` 3 splits responses with many revisits."""
    monkeypatch.setattr(revisits, "REVISITS_PER_TASK", per_task)
    rng = random.Random(6)
    rows = []
    for i in range(300):
        full = rng.random() < 0.1
        status = rng.choice([200, 200, 500]) if full else 304
        tag = [("ETag", rng.choice("ab"))] if rng.random() < 0.7 else None
        when = datetime(2024, 1, 1, 0, rng.randrange(60))
        rows.append((f"r{i:03}", f"http://{rng.choice('xxxxyz')}.org/", when, "response" if full else "revisit", status, tag, f"text {i}" if full else None))
    schema = "record_id string, url string, captured_at timestamp, kind string, status int, headers array<struct<name:string,value:string>>, payload string"
    want = {}
    for name, url, when, kind, _, tag, _ in rows:
        if kind == "revisit":
            earlier = [(r[2], r[0], r[5], r[6]) for r in rows if r[1] == url and r[3] == "response" and r[4] == 200 and r[2] <= when]
            _, source, old, payload = max(earlier, default=(None, None, None, None))
            changed = bool(source and tag and old and tag != old)
            want[name] = ("missing", None, None) if not source else ("changed", None, None) if changed else ("resolved", source, payload)
    found = resolve_revisits(spark.createDataFrame(rows, schema).repartition(4)).collect()
    assert len(found) == len(want)
    assert {r.record_id: (r.outcome, r.response_id, r.payload) for r in found} == want


def test_stages_keep_the_columns_of_documents(spark, data_dir):
    """Columns named like those that the stages work with, a null text and repeated rows."""
    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(60)
    docs = docs.union(docs.limit(5)).union(docs.limit(1).withColumn("text", F.lit(None).cast("string")))
    own = {c: F.concat(F.lit(c), F.col("doc_id")) for c in ("quality", "score", "predicted", "n_words", "kept", "leaks", "start")}
    docs = docs.withColumns(own)
    for name, stage in corpus_pipeline.STAGES[:4]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        rows = kept.collect()
        assert rows and all(r[c] == f"{c}{r.doc_id}" for r in rows for c in own), name


def test_pipeline(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:4]:
        assert stage(spark, docs.limit(0), folder).columns == docs.columns
    pieces = corpus_pipeline.run(spark, folder)
    kept = pieces.select("doc_id").distinct().count()
    assert 0.5 * docs.count() < kept < docs.count()
