"""Ranked search, source comparison and page filters against plain Python.

All texts and addresses below are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from shoplens.llm import host_trust, ranked_search, source_divergence

WORDS = "Été the boat 12 old mill's ÉTÉ été x9 birds sang green Hills naïve 日本 ok".split()
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
SCHEMA = "doc_id bigint, text string, lang string, source string, score string, rank string"


@pytest.fixture(scope="module")
def rows():
    chosen = random.Random(1)

    def text(size: int) -> str:
        return " ".join(chosen.choice(WORDS[:chosen.randint(2, len(WORDS))]) for _ in range(size))

    out = [(i, text(chosen.randint(1, 60)), chosen.choice(["en", "en", "fr", None]),
            chosen.choice("aaabcd"), "s", "r") for i in range(400)]
    out += [(400, None, "en", None, None, None), (401, "", "xx", "a", None, None),
            (402, " .,!\n", "xx", "b", None, None), (403, text(20_000), "en", "e", None, None),
            (404, "the boat", "en", "a", "s", "r"), (405, "the boat", "en", "a", "s", "r")]
    return out


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([*rows, rows[7]], SCHEMA).repartition(3)


def test_search_equals_scoring_every_document(spark, rows, docs, monkeypatch):
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    held = [(i, Counter(pattern.findall((t or "").translate(LOWER)))) for i, t, *_ in [*rows, rows[7]]]
    documents = sum(bool(c) for _, c in held)
    total = sum(c.total() for _, c in held)
    holding = Counter(t for _, c in held for t in c)
    items = [(1, "the old boat, x9"), (2, "ÉTÉ green"), (3, None), (4, "unseen words"), (5, "the the"),
             (1, "the old boat, x9"), (6, "日本 naïve mill's 12")]
    queries = spark.createDataFrame(items, "item_id int, text string")

    def expected(text: str | None, k: int) -> list[tuple[int, int, int]]:
        scores = []
        for doc, counts in held:
            m = 50 + 50 * counts.total() * documents // total
            score = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[t] + 1)))
                        * (10 ** 9 * counts[t] // (1000 * counts[t] + 20 * m))
                        for t in set(pattern.findall((text or "").translate(LOWER))) if t in counts)
            scores += [(-score, doc)] if score else []
        return [(n, doc, -score) for n, (score, doc) in enumerate(sorted(scores)[:k], 1)]

    monkeypatch.setattr(ranked_search, "SHORT", 3)
    monkeypatch.setattr(ranked_search, "OPENED", 2)
    for k, batch in ((7, 2), (1000, 100)):
        found = defaultdict(list)
        for r in ranked_search.search_documents(docs, queries, k, batch=batch).collect():
            found[r.item_id].append((r["rank"], r.doc_id, r.score))
        assert {i: sorted(x) for i, x in found.items()} == {
            i: expected(t, k) for i, t in items if expected(t, k)}
    assert ranked_search.search_documents(docs.limit(0), queries).count() == 0
    assert ranked_search.search_documents(docs, queries.limit(0)).count() == 0


def test_interval_bounds_lead_to_the_best_documents():
    chosen = np.random.default_rng(2)
    for _ in range(50):
        size = int(chosen.integers(1, 900))
        postings = [np.flatnonzero(chosen.random(size) < p) for p in (0.9, 0.3, 0.02, 0.0)]
        impacts = [chosen.integers(0, 6, len(p)) for p in postings]  # many equal scores
        lists = ranked_search.ImpactLists(np.array([len(p) for p in postings]),
                                          np.concatenate(postings), np.concatenate(impacts), size)
        total = np.zeros(size, np.int64)
        for docs, values in zip(postings, impacts):
            total[docs] += values
        ids = chosen.permutation(size)
        none = np.zeros(0, np.int64)
        scores, found = ranked_search.best_documents(lists, ids, np.arange(4), 10, (none, none))
        order = np.lexsort((ids, -total))
        order = order[total[order] > 0][:10]
        assert (scores.tolist(), found.tolist()) == (total[order].tolist(), ids[order].tolist())


def test_source_comparison_equals_plain_counting(rows, docs):
    pattern = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
    groups, langs, holding = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in [*rows, rows[7]]:
        terms = pattern.findall((text or "").translate(LOWER))
        groups[lang or "", source or ""].update(terms)
        langs[lang or ""].update(terms)
        holding[lang or ""].update(set(terms))

    def shares(lang: str, counts: Counter) -> dict[str, int]:
        kept = [t for t, n in holding[lang].items() if n >= 30]
        total = sum(counts[t] for t in kept) + 5 * len(kept)
        return {t: 1 + 10 ** 9 * (counts[t] + 5) // total for t in kept}

    expected = []
    for (lang, source), counts in groups.items():
        own, usual = shares(lang, counts), shares(lang, langs[lang])
        others = {s: shares(lang, c) for (other, s), c in groups.items() if other == lang and s != source}
        pairs = [(-sum(abs(own[t] - p[t]) for t in own), s.encode()) for s, p in others.items()]
        terms = [(usual[t] - own[t], t.encode()) for t in own if counts[t] and own[t] > usual[t]]
        for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:4])):
            expected += [(lang, source, part, item.decode(), -value, n)
                         for n, (value, item) in enumerate(items, 1)]
    assert sorted(map(tuple, source_divergence.compare_sources(docs, k=4).collect())) == sorted(expected)
    assert any(lang == "xx" for lang, *_ in expected)  # a language without any kept term
    assert source_divergence.compare_sources(docs.limit(0)).count() == 0


def test_skyband_keeps_rows_with_few_dominating_others():
    chosen = np.random.default_rng(3)
    more, less = chosen.integers(0, 40, (2, 1500))
    order = chosen.permutation(1500)
    for k in (1, 5):
        above = ((more >= more[:, None]) & (less <= less[:, None]) & (order < order[:, None])).sum(axis=1)
        assert sorted(source_divergence.skyband(more, less, order, k)) == np.flatnonzero(above < k).tolist()


def test_page_rules_and_addresses(spark):
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow"}
    expected = {
        "https://A.Example.COM/en/1?x=/fr/": ("a.example.com", "/en/1", "example.com/en/", "block"),
        "http://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://example.com/EN/1#top": ("example.com", "/EN/1", "com/", "allow"),
        "http://telecom/a": ("telecom", "/a", None, "allow"),
        "http://shop.com": ("shop.com", "", None, "allow"),
        "http://shop.com?to=http://b.org/": ("shop.com", "", None, "allow"),
        "b.org/en/": ("", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow")}
    pages = spark.createDataFrame([(i, u, None, "h") for i, u in enumerate(expected)],
                                  "page_id int, url string, html string, host string")
    for r in host_trust.judge_pages(pages, rules, steps=2).collect():
        assert (r.host, r.path, r.rule, r.verdict) == list(expected.values())[r.page_id]
    assert host_trust.judge_pages(pages.limit(0), rules, steps=1).count() == 0
    assert {r.verdict for r in host_trust.judge_pages(pages, {}, steps=1).collect()} == {"allow"}


def test_hosts_are_known_by_their_links(spark):
    def link(*hosts: str) -> str:
        return " ".join(f'<a class="x" href="https://{h}/p">x</a> <a href=/local>y</a>' for h in hosts)

    html = {"bad.org/x": link("farm.net"), "feeds-bad.net/": link("bad.org", "BAD.org"),
            "good.com/": link("fine.net"), "fine.net/": link("good.com"), "alone.net/": "",
            "sub.bad.org/": "", "farm.net/": None}
    pages = spark.createDataFrame([(n, f"http://{u}", h) for n, (u, h) in enumerate(html.items())],
                                  "page_id bigint, url string, html string")
    rules = {"bad.org/x": "block", "good.com/": "allow"}
    rows = {r.host: r for r in host_trust.judge_pages(pages, rules, most_distrust=0.3).collect()}
    assert {h for h, r in rows.items() if r.verdict == "block"} == {"bad.org", "feeds-bad.net", "sub.bad.org"}

    hosts = sorted(rows)
    passed = np.zeros((2, len(hosts), len(hosts)))
    links = [("bad.org", "farm.net"), ("feeds-bad.net", "bad.org"), ("good.com", "fine.net"),
             ("fine.net", "good.com"), ("sub.bad.org", "bad.org"), ("bad.org", "sub.bad.org")]
    for a, b in links:
        passed[0, hosts.index(a), hosts.index(b)] = passed[1, hosts.index(b), hosts.index(a)] = 1
    passed /= np.maximum(passed.sum(axis=2, keepdims=True), 1)
    start = np.array([[h == "good.com" for h in hosts], [h == "bad.org" for h in hosts]], float)
    rank = start
    for _ in range(host_trust.STEPS):
        rank = start + 0.85 * np.einsum("kab,ka->kb", passed, rank)
    for host, good, bad in zip(hosts, *rank):
        unruled = host not in ("good.com", "bad.org")
        assert rows[host].distrust == pytest.approx(bad / (good + bad + unruled), abs=1e-4)
