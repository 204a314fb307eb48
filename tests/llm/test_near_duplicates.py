"""Groups of near duplicates and components against brute force."""

import random

import numpy as np

from ledgerlens.llm import near_duplicates as nd
from ledgerlens.operators.graph import components


def smallest_reachable(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_components_match_union_find(spark):
    r = random.Random(3)
    links = [(r.randint(0, 400), r.randint(0, 400)) for _ in range(250)] + [(i, i + 1) for i in range(500, 560)] + [(7, 7)]
    want = smallest_reachable({x for ab in links for x in ab}, links)
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {n: c for n, c in want.items() if n != c}


def test_similarity_is_estimated_from_registers():
    r = np.random.default_rng(1)
    for shared, own in ((900, 50), (500, 250), (0, 400)):
        keys = r.integers(1, 1 << 63, shared + 2 * own, dtype=np.uint64)
        sets = [keys[:shared + own], np.concatenate([keys[:shared], keys[shared + own:]])]
        a, b = nd.sketches(np.array([len(x) for x in sets]), np.concatenate(sets))
        n = np.array([float(shared + own)])
        assert abs(nd.likely_similarity(a[None], b[None], n, n)[0] - shared / len(keys)) < 0.15


def test_groups_match_brute_force(spark):
    r = random.Random(5)
    word = lambda: "".join(r.choice("abcdefgh") for _ in range(3))
    texts = []
    for _ in range(12):  # made-up texts, each followed by a chain of edited copies
        text = [word() for _ in range(r.randint(3, 120))]
        for _ in range(r.randint(1, 12)):
            texts.append(" ".join(text))
            text = list(text)
            for _ in range(r.randint(0, 1 + len(text) // 60)):
                text[r.randrange(len(text))] = word()
    texts += [texts[0].upper(), "one", "One", "one two", None, "", " \n ", "x " * 50, "x " * 60]
    rows = [(i * 3, t) for i, t in enumerate(texts)] + [(0, texts[0]), (None, texts[0])]

    def shingles(text):
        w = (text or "").lower().encode().split()
        return {tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2))} if w else set()

    sets = {i: shingles(t) for i, t in rows if i is not None}
    links = [(a, b) for a in sets for b in sets if a < b and (u := len(sets[a] | sets[b])) and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * u]
    want = smallest_reachable(sets, links)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = nd.near_duplicate_groups(docs, 3, 85).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got if r.doc_id is not None) == \
        sorted((i, len(sets[i]), want[i]) for i, _ in rows if i is not None)
    assert [r.component_id for r in got if r.doc_id is None] == [None]
    assert nd.near_duplicate_groups(docs.limit(0)).count() == 0


def test_crowded_group_loses_no_link(spark):
    """Many edited copies of one text, most of them just too different from each other."""
    rng = np.random.default_rng(5)
    rows = []
    for i in range(300):
        words = [f"w{k}" for k in range(200)]
        for at in rng.choice(200, rng.integers(1, 9), replace=False):
            words[at] = f"x{rng.integers(40)}"
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in nd.near_duplicate_groups(docs, 3, 85).collect()}
    sets = [{tuple(t.split()[k:k + 3]) for k in range(198)} for _, t in rows]
    links = [(a, b) for a in range(300) for b in range(a) if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    want = smallest_reachable(range(300), links)
    assert 20 < len(set(want.values())) < 280
    assert got == want
