"""Reply trees and token counts against plain versions, on made-up chats and texts."""

import base64
import bisect
import hashlib
import os
import random

import numpy as np
import tiktoken
from pyspark.sql import functions as F

from ledgerlens.llm import conversations as chats
from ledgerlens.llm.token_counts import SPLIT, count_section_tokens


def test_reply_trees(spark):
    r = random.Random(1)
    rows = [(0, None, "user", "hi", 0.5), (1, 999, "user", "orphan", 1.0)]
    rows += [(i, i - 1 if i % 7 else r.randrange(i), r.choice(["user", "assistant", None]), r.choice(["<|im_end|>", "<\\|x|", "a\nb", None, "é𝄞"]), r.random()) for i in range(2, 150)]
    by_id, parents = {x[0]: x for x in rows}, {x[1] for x in rows}
    got = {x.leaf: x for x in chats.format_reply_trees(spark.createDataFrame(rows, "id long, parent long, role string, text string, score double")).collect()}
    assert set(got) == set(by_id) - parents
    by_root = {}
    for leaf, out in got.items():
        path = [by_id[leaf]]
        while path[0][1] in by_id:
            path.insert(0, by_id[path[0][1]])
        text = "".join(f"<|im_start|>{p[2] or ''}\n{(p[3] or '').replace('<' + chr(92) + '|', '<' + chr(92) * 2 + '|').replace('<|', '<' + chr(92) + '|')}<|im_end|>\n" for p in path)
        assert (out.root, out.n_turns, out.conversation) == (path[0][0], len(path), text)
        assert [text[s.start:s.end].replace("<\\", "<") for s in out.loss_spans] == [p[3] or "" for p in path if p[2] == "assistant"]
        by_root.setdefault(out.root, []).append((out.branch_rank, -np.mean([p[4] for p in path])))
    for ranks in by_root.values():
        assert [x for x, _ in sorted(ranks)] == list(range(1, len(ranks) + 1))
        assert np.all(np.diff([s for _, s in sorted(ranks)]) > -1e-12)


def test_circles_of_replies_are_left_out(spark):
    """Two messages that answer each other, with a reply below them, beside a sound tree."""
    rows = [(1, 2), (2, 1), (3, 2), (4, 3), (5, None), (6, 5), (7, 7)]
    got = chats.root_to_leaf_paths(spark.createDataFrame(rows, "id long, parent long")).collect()
    assert sorted(map(tuple, got)) == [(6, 5, 1), (6, 6, 0)]


def test_turns_survive_the_round_trip(spark):
    r = random.Random(2)
    rows = [(i % 9, None if i == 5 else i // 9, r.choice(["user", "assistant", "system", "<|x", "a\nb\\n", "<\\|"]), r.choice(["<|im_end|>\n<|im_start|>user\nx", "<\\\\|<|", "\\", "", None, "naïve\n\n", "<"])) for i in range(120)]
    rows += [rows[7], rows[7]]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {x.conv_id: x for x in chats.conversation_digests(chats.format_reply_trees(chats.reply_chains(table))).collect()}
    sha = lambda x: hashlib.sha256(x.encode()).hexdigest()
    for conv in range(9):
        turns = sorted((x[1:] for x in rows if x[0] == conv), key=lambda t: (t[0] is not None, t[0], t[1], t[2] is not None, t[2]))
        learned = "".join(t[2] or "" for t in turns if t[1] == "assistant")
        x = got[conv]
        assert (x.n_turns, x.turns_sha256) == (len(turns), sha("".join(f"{t[1]}\n{t[2] or ''}\n" for t in turns)))
        assert (x.loss_chars, x.loss_sha256) == (len(learned), sha(learned))
    assert chats.conversation_digests(chats.format_reply_trees(chats.reply_chains(table.limit(0)))).count() == 0


def test_section_counts_add_up(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    whole = tiktoken.Encoding("plain", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    texts = ["Heading here\nBody text, naïve 𝄞𝄞 words.", "no break", "", None, "x" * 30000, "a b c " * 4000, "\n\n", "a" + "\n " * 9000 + "b\n"]
    rows = [(i, t, [("a", 0, 5), ("b", 5, 9)]) for i, t in enumerate(texts)] + [(8, "hello world", None), (8, "hello world", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, sections array<struct<name: string, start: int, end: int>>")
    got = count_section_tokens(docs.withColumn("section", F.lit(1))).collect()
    total, part = {}, {}
    for x in got:
        total[x.doc_id] = total.get(x.doc_id, 0) + x.tokens
        part[x.doc_id, x.section] = x.tokens
    for i, t in enumerate(texts):
        coded = whole.encode_ordinary(t or "")
        starts = whole.decode_with_offsets(coded)[1] if coded else []
        assert total[i] == len(coded)
        assert part[i, "a"] == sum(s < 5 for s in starts) and part[i, "b"] == sum(5 <= s < 9 for s in starts)
    assert total[8] == 4
    assert count_section_tokens(docs.limit(0)).count() == 0
    lines = {(x.doc_id, int(x.section)): x.tokens for x in count_section_tokens(docs.where("doc_id < 8"), sections_col=None).collect()}
    expected = {}
    for i, t in enumerate(texts):
        starts = [0] + [k + 1 for k, c in enumerate(t or "") if c == "\n" and k + 1 < len(t)] if t else []
        expected |= {(i, n): 0 for n in range(1, len(starts) + 1)}
        for s in whole.decode_with_offsets(whole.encode_ordinary(t or ""))[1] if t else []:
            expected[i, bisect.bisect(starts, s)] += 1
    assert lines == expected


def test_white_space_of_any_length(spark):
    """A million spaces or line breaks in a row, which the plain pattern cannot take."""
    texts = [" " * 1_000_000 + "end", "start" + "\n" * 1_000_000, "a" + "\n" * 1_000_000 + "b"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = docs.join(count_section_tokens(docs.withColumn("sections", F.lit(None).cast("array<struct<name: string, start: int, end: int>>"))), "doc_id")
    assert {x.doc_id: x.tokens for x in got.collect()} == {0: 1_000_000, 1: 500_001, 2: 500_003}
