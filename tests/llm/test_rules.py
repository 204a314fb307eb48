"""Quality rules: counts against plain versions, held-out accuracy, and odd rows."""

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from ledgerlens.llm import fingerprints as fp
from ledgerlens.llm import rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    text = text or ""
    words = WORD.findall(text)
    seen, dup_lines = set(), 0
    for line in text.split("\n"):
        dup_lines += bool(WORD.search(line)) and line in seen
        seen.add(line)
    runs = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i, run in enumerate(zip(words, words[1:], words[2:])) if runs[run] > 1 for k in range(3)}
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup_lines, len(repeated)]


def test_counts():
    r = random.Random(1)
    texts = ["".join(r.choice(["a", "b ", "é", "\n", "\n\n", " ", "#", "𝄞 ", "\r\n", "x y z ", " "]) for _ in range(r.randrange(60))) for _ in range(800)]
    texts += [None, "", "\n", "a\na", "a\na\n", "a a a a", "same line\n" * 5, " \n \n"]
    got = [rules.count_marks(data, bounds) for _, data, bounds in fp.text_blocks(pa.array(texts), limit=3000)]
    assert np.concatenate(got).tolist() == [plain_counts(t) for t in texts]


def test_curve_gives_the_share_of_good_texts():
    r = np.random.default_rng(2)
    values = r.normal(size=20000)
    slope, shift = rules.logistic_curve(values, (r.uniform(size=20000) < rules.chance(3 * values - 1)).astype(int))
    assert abs(slope - 3) < 0.2 and abs(shift + 1) < 0.1


def test_held_out_accuracy(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    out = rules.checked_documents(spark, tables).where("not base_failed").where(rules.held_out("doc_id"))
    rows = out.join(spark.read.parquet(os.path.join(tables, "labels.parquet")), "doc_id").select("quality", "chance", "kept").toPandas()
    assert ((rows.quality == 1) == rows.kept).mean() > 0.97
    assert rows.kept[rows.quality == 1].mean() > 0.98
    assert abs(rows.chance.mean() - rows.quality.mean()) < 0.03


def test_odd_rows(spark):
    r = random.Random(3)
    word = lambda good: "".join(r.choice("aeioust" if good else "XQZ#$%") for _ in range(5))
    rows = [(i, " ".join(word(i % 2) for _ in range(60))) for i in range(150)]
    rows += [(300, None), (301, ""), (302, "x" * 3_000_000), (303, "the same words " * 50), (None, rows[1][1]), rows[5], (304, "ab")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as label", "2 as kept").repartition(3)
    labels = spark.createDataFrame([(i, i % 2) for i in range(150)] + [(7, None), (None, 1), (9999, 0)], "doc_id long, quality int")
    got = rules.apply_rules(docs, labels).collect()
    assert sorted(map(str, [(x.doc_id, [x[c] for c in rules.COUNTS]) for x in got])) == sorted(map(str, [(i, plain_counts(t)) for i, t in rows]))
    for x in got:
        assert x.base_failed == (x.n_words < 50 or 2 * x.n_repeat_words > x.n_words)
        assert x.kept == (not x.base_failed and (x.doc_id is None or x.doc_id % 2 == 1))
    assert all(x.kept != x.base_failed for x in rules.apply_rules(docs, labels.limit(0)).collect())
    assert rules.apply_rules(docs.limit(0), labels).count() == 0
