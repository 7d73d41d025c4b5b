"""URL rules, licence scans and repetition rules against plain Python versions."""

import re
from collections import Counter

from basketry.llm.license_scan import NOTICES, PHRASES, scan_licenses
from basketry.llm.repetition import judge_repetition
from basketry.llm.url_rules import judge_urls

RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("b.org", "block"), ("b.org", "allow"), (None, "block")]


def verdict(url):
    host = path = ""
    if url and "://" in url:
        host, path = re.fullmatch(r"(?s)([^/?#]*)([^?#]*).*", url.split("://", 1)[1]).groups()
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    best = (-1, -1, "allow", None)
    for rule, v in RULES:
        if rule:
            h = rule.split("/")[0]
            if (host == h or host.endswith("." + h)) and path.startswith(rule[len(h):]):
                best = max(best, (len(rule), len(h), v, rule))
    return host, path, best[3], best[2]


def test_urls(spark):
    urls = [None, "", "example.org/es/", "http://example.org", "http://example.org/", "HTTP://WWW.Example.ORG/es/x?q=/en/1", "a://b://c.org/d",
            "http://example.org/en/12#x", "http://notexample.org/es/", "http://a.b.org?x/", "http://b.org", "x://\u00c9.org/\n/", "://", "http://org/"]
    pages = spark.createDataFrame([(i, u, "own") for i, u in enumerate(urls * 2)], "page_id long, url string, rule string")
    rules = spark.createDataFrame(RULES, "rule string, verdict string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert got == {i: verdict(u) for i, u in enumerate(urls * 2)}
    assert {r.verdict for r in judge_urls(pages, rules.limit(0)).collect()} == {"allow"}
    assert judge_urls(pages.limit(0), rules).count() == 0


def test_licenses(spark):
    notice = next(n for n, label in NOTICES.items() if label == "bsd")
    changed = notice.replace("source and", "source or", 1).replace("with or without", "with or, perhaps, without")
    texts = [None, "", "MIT License. The mit-license!", "mit", "under CC BY-NC 4.0", f"x {notice} y", f"a b {changed}", "apache\nLICENSE apache license",
             " foo bar ".join(" ".join(notice.split()[i:i + 3]) for i in range(0, 21, 2)),
             "gnu general public", notice[: len(notice) // 2], "of the " * 300, "mit license"]
    docs = spark.createDataFrame([(None if i == 12 else i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    for r in scan_licenses(docs).collect():
        text = texts[12 if r.doc_id is None else r.doc_id] or ""
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
        places = [(i, label) for p, label in PHRASES.items() for i in range(len(words)) if words[i:i + p.count(" ") + 1] == p.split()]
        starts = [i for i, _ in places]
        assert (r.n_words, r.n_base) == (len(words), len(places))
        assert (r.first_word, r.last_word) == ((min(starts), max(starts)) if starts else (None, None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        more = {4: {"cc-by-nc"}, 5: {"bsd"}, 6: {"bsd"}}.get(r.doc_id, set())
        assert r.labels == ",".join(sorted({label for _, label in places} | more))
        assert (r.score > 0) == bool(r.labels) and r.score <= 1
    assert scan_licenses(docs.limit(0)).count() == 0


def repetition(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen, lines = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            lines += line in seen
            seen.add(line)
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), lines, len(covered)


def test_repetition(spark):
    plain = " ".join(f"w{i}" for i in range(60))
    texts = [None, "", "\n\n", "a b a b a b", "x\nx\n x\n\nx", "\u00e9\u00e9 \u00a0 # %", plain, plain + "\n" + plain, plain * 200, f"{plain}\nw1 w2\nw1 w2"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, kept int")
    got = {r.doc_id: r for r in judge_repetition(docs).collect()}
    for i, t in enumerate(texts):
        r = got[i]
        want = repetition(t or "")
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 50 or 2 * want[4] > want[0])
    assert [i for i in got if got[i].kept] == [6, 9]
    assert judge_repetition(docs.limit(0)).count() == 0


def test_repeated_passages_of_every_length(spark):
    """Twenty passages come twice, with a few more or a few less characters than their length allows."""
    rows = []
    for size, most in {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}.items():
        for more in (-2, 2):
            words = [f"w{i:04}" for i in range(int(20 * size / most) - more - 20 * size - 20)]
            again = [w for k in range(20) for w in [f"x{k:04}", *words[k * size:(k + 1) * size]]]
            rows.append((size, more > 0, " ".join(words + again)))
    docs = spark.createDataFrame(rows, "size int, too_much boolean, text string")
    assert [(r.size, r.too_much) for r in judge_repetition(docs).collect() if r.kept == r.too_much] == []
