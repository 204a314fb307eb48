"""Ranked search against scoring every document, on made-up texts."""

import math
import random
import re
from collections import Counter

import numpy as np

from ledgerlens.llm import lexical_search
from ledgerlens.llm.lexical_search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def own_terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plain_ranking(docs, items, k):
    """Score every document for every item by the formula alone."""
    held = [(doc_id, Counter(own_terms(text))) for doc_id, text in docs]
    n_docs, n_terms = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    df = Counter(w for _, c in held for w in c)
    out = {}
    for item_id, text in items:
        scored = []
        for doc_id, c in held:
            m = 25 + 75 * c.total() * n_docs // max(n_terms, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * m)) for w in own_terms(text) if w in c)
            if score > 0 and doc_id is not None:
                scored.append((-score, doc_id))
        out[item_id] = [(doc_id, -s) for s, doc_id in sorted(scored)[:k]]
    return out


def test_agrees_with_scoring_everything(spark):
    r = random.Random(5)
    words = [f"w{i}" for i in range(150)] + ["É", "é", "ÀB", "7", "𝄞x"]
    text = lambda n: r.choice([" ", ", ", "_"]).join(r.choice(words[: r.choice([5, 40, 155])]).upper() if r.random() < 0.2 else r.choice(words) for _ in range(n))
    docs = [(i, text(r.randrange(60))) for i in range(400)]
    docs += [(1000 + i, docs[7][1]) for i in range(40)] + [docs[3], (2000, None), (2001, ""), (2002, "... !"), (None, "w1 w2"), (2003, "w3 " * 50000)]
    items = [(i, text(r.randrange(1, 30))) for i in range(25)] + [(50, docs[7][1]), (51, ""), (52, None), (53, "nowhere"), (54, "w3 w3 w3")]
    items.append(items[0])
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as score", "2 as item_id").repartition(3)
    asked = spark.createDataFrame(items, "item_id int, text string")
    want = plain_ranking(docs, items, 10)
    for size, block in ((10**6, 500), (300, 10**6)):
        got = {}
        for x in sorted(rank_documents(table, asked, chars_per_pass=size, block_size=block).collect()):
            got.setdefault(x.item_id, []).append((x.doc_id, x.score))
            assert x.rank == len(got[x.item_id])
        assert got == {k: v for k, v in want.items() if v}
    assert rank_documents(table.limit(0), asked).count() == rank_documents(table, asked.limit(0)).count() == 0


def test_few_documents_get_a_score_once_the_rest_cannot_win():
    """A rare term settles the search: documents with only the common one stay out."""
    rows = np.append(np.arange(3), np.arange(1000))
    block = lexical_search.Block(np.arange(1000), np.array([0, 3, 1003]), rows, np.append(np.full(3, 900), np.full(1000, 5)))
    scores = lexical_search.search_block(block, [(0, 1), (1, 2)], 3, 0)
    assert scores[:3].tolist() == [910] * 3 and not scores[3:].any()
