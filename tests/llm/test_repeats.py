"""Removal of repeated passages against brute force over small made-up texts."""

import random

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm.substrings import drop_repeated_words
from ledgerlens.llm.suffixes import drop_repeated_bytes


def made_up_texts(seed, n=60):
    """Random words with shared passages, whole copies, repetitive text and odd rows."""
    r = random.Random(seed)
    word = lambda: "".join(r.choice("abcdé") for _ in range(r.randint(1, 4)))
    passages = [[word() for _ in range(r.randint(5, 40))] for _ in range(5)]
    texts = []
    for _ in range(n):
        parts = []
        for _ in range(r.randint(0, 5)):
            p = r.choice(passages)
            a = r.randint(0, 5)
            parts += p[a:len(p) - r.randint(0, 5)] if r.random() < 0.5 else [word() for _ in range(r.randint(1, 25))]
        texts.append(r.choice([" ", "\n", " x ", "\t "]).join(parts))
    texts += [texts[3], texts[3], None, "", "  \n", "a " * 80, "a " * 70, "b" * 300]
    return list(enumerate(texts)) + [(7, texts[3]), (None, texts[3])]


def windows_by_document(rows, tokens, length):
    return [(i, [tuple(tokens[k][s:s + length]) for s in range(len(tokens[k]) - length + 1)]) for k, (i, _) in enumerate(rows)]


@pytest.mark.parametrize("seed", [1, 2])
def test_repeated_words_match_brute_force(spark, seed):
    rows, length = made_up_texts(seed), 10
    tokens = [(t or "").encode().split() for _, t in rows]
    first = {}
    for i, seen in windows_by_document(rows, tokens, length):
        for w in seen if i is not None else ():
            first[w] = min(first.get(w, i), i)
    want = []
    for (i, seen), own in zip(windows_by_document(rows, tokens, length), tokens):
        drop = {s + k for s, w in enumerate(seen) if i is not None and first[w] < i for k in range(length)}
        want.append((i, b" ".join(x for k, x in enumerate(own) if k not in drop).decode(), len(own), len(drop)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("row_key", F.lit("x")).repartition(5)
    got = [tuple(r) for r in drop_repeated_words(docs, length, 3).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert sum(x[3] for x in want) > 500


@pytest.mark.parametrize("keep_first", [True, False])
@pytest.mark.parametrize("seed", [1, 2])
def test_repeated_bytes_match_brute_force(spark, seed, keep_first):
    rows, length = made_up_texts(seed), 40
    rows = [x for x in rows if x != (7, rows[3][1])] if keep_first else rows
    tokens = [(t or "").encode() for _, t in rows]
    places = {}
    for k, (i, seen) in enumerate(windows_by_document(rows, tokens, length)):
        for s, w in enumerate(seen if i is not None else ()):
            places.setdefault(w, []).append((i, k, s))
    want = []
    for k, ((i, seen), own) in enumerate(zip(windows_by_document(rows, tokens, length), tokens)):
        drop = {s + x for s, w in enumerate(seen) if i is not None and len(places[w]) > 1
                and (not keep_first or min(places[w]) != (i, k, s)) for x in range(length)}
        want.append((i, bytes(x for k, x in enumerate(own) if k not in drop), len(own), len(drop), sum(x - 1 not in drop for x in drop)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = [(r.doc_id, bytes(r.kept), r.n_bytes, r.n_removed, len(r.spans)) for r in drop_repeated_bytes(docs, length, 15, keep_first).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert sum(x[3] for x in want) > 2000


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert drop_repeated_words(docs).count() == 0
    assert drop_repeated_bytes(docs).count() == 0
