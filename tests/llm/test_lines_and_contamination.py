"""Line chunks and benchmark search against plain versions, on made-up texts."""

import random

from pyspark.sql import functions as F

from ledgerlens.llm.contamination import best_match, find_items, plain
from ledgerlens.llm.lines import drop_repeated_lines


def test_repeated_lines_are_removed_once(spark):
    r = random.Random(2)
    line = lambda: "".join(r.choice("abc é") for _ in range(30)) + "\n"
    block = "".join(line() for _ in range(40))
    own = ["".join(line() for _ in range(12)) for _ in range(30)]
    rows = [(i, own[i] + block + own[i][::-1].strip()) for i in range(20)] + [(i, own[i]) for i in range(20, 30)]
    rows += [(30, rows[25][1]), (31, None), (32, ""), (33, "\n\n\n"), (34, "single"), (35, "single"), (None, rows[0][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("row_key", F.lit("kept")).repartition(4)
    out = drop_repeated_lines(docs)
    assert out.columns == ["doc_id", "text", "row_key", "removed_bytes"]
    got = {x.doc_id: x for x in out.collect()}
    assert len(got) == len(rows)
    for i, text in rows:
        raw = (text or "").encode()
        assert got[i].row_key == "kept" and len((got[i].text or "").encode()) + got[i].removed_bytes == len(raw)
        if i is None or i == 0 or i in range(20, 30) or i > 30:
            assert got[i].text == text
        elif i < 20:
            assert got[i].text.startswith(own[i][:300]) and got[i].removed_bytes > 0.6 * len(block.encode())
    assert got[30].removed_bytes > 0.5 * len(rows[25][1].encode())
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def plain_removal(rows):
    """Keep a line if no pair of lines it stands in has been seen before."""
    seen, out = set(), {}
    for i, text in rows:
        lines, gone = text.split("\n"), set()
        for n, pair in enumerate(zip(lines, lines[1:])):
            gone |= {n, n + 1} if pair in seen else set()
            seen.add(pair)
        out[i] = [line for n, line in enumerate(lines) if n not in gone]
    return out


def test_short_passages_go_completely(spark):
    r = random.Random(5)
    line = lambda: "".join(r.choice("abcdefg é") for _ in range(r.randint(10, 60))) + "."
    passages = [[line() for _ in range(n)] for n in (2, 3, 4, 5, 6) for _ in range(4)]
    rows = []
    for i in range(60):
        own = [[line() for _ in range(r.randint(1, 4))] for _ in range(3)]
        rows.append((i, "\n".join(own[0] + passages[i % 20] + own[1] + passages[(i * 7 + 3) % 20][1:] + own[2])))
    rows += [(60 + i, rows[i][1]) for i in range(20)] + [(80, "x y\nx y\nx y\nx y")]
    got = {x.doc_id: x.text for x in drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()}
    want = plain_removal(rows)
    assert {i: text.split() for i, text in got.items()} == {i: " ".join(lines).split() for i, lines in want.items()}
    assert all(got[i] == "" for i in range(60, 80))


def test_nothing_is_left_of_exact_copies(spark):
    texts = ["one\n\ntwo words\n", "\n first\nsecond\n\nthird \n\n", "a\r\nb\r\nc", "a heading\n" + "\n".join(f"line {n}" for n in range(50))]
    rows = [(i, text) for i, text in enumerate(texts * 3)]
    got = {x.doc_id: x for x in drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, text in rows:
        assert (got[i].text, got[i].removed_bytes) == ((text, 0) if i < len(texts) else ("", len(text)))


def plain_best(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        last, row = row, [i]
        for j, b in enumerate(text, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (a != b)))
    return min(row)


def test_edit_distance_matches_the_table():
    r = random.Random(1)
    for _ in range(300):
        a, b = ("".join(r.choice("abc") for _ in range(r.randint(lo, 20))) for lo in (1, 0))
        cost, end = best_match(a, b)
        assert cost == plain_best(a, b) == plain_best(a[::-1], b[:end][::-1])


def test_items_are_found_with_edits(spark):
    r = random.Random(4)
    word = lambda: "".join(r.choice("abcdefghijk") for _ in range(r.randint(2, 8)))
    items = [(i, " ".join(word() for _ in range(40))) for i in range(12)] + [(12, "tiny"), (13, None), (14, "")]
    rows, want = [], set()
    for n in range(120):
        text = [word() for _ in range(r.randint(0, 80))]
        if n % 3 == 0:
            i, leak = items[n % 12]
            leak = list(leak)
            for _ in range(n % 4 * 3):
                leak[r.randrange(len(leak))] = r.choice(["", "x", "yz"])
            text.insert(r.randint(0, len(text)), "".join(leak).upper().replace(" ", "\n "))
        rows.append((n, "  ".join(text)))
        want |= {(n, i) for i, item in items[:12] if plain_best(plain(item), plain(rows[-1][1])) <= int(len(plain(item)) * 0.05)}
    rows += [(200, None), (201, ""), (None, items[0][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    table = spark.createDataFrame(items, "item_id long, text string")
    got = {(x.doc_id, x.item_id) for x in find_items(docs, table).collect()}
    assert got == want | {(None, 0)} and len(want) > 25
    assert {(x.doc_id, x.item_id) for x in find_items(docs, table, batch_chars=500).collect()} == got
    assert find_items(docs, table.limit(0)).count() == 0


def test_short_items_are_found_as_whole_words(spark):
    items = spark.createDataFrame([(1, "Paris"), (2, "42"), (3, "in  1969."), (4, " ")], "item_id long, text string")
    texts = ["We went to PARIS, then home", "comparison of parisians", "it is 142 or 421", "(42)", "Comparis paris", "In\n1969. After", "in 1969", "begin 1969.", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {(x.doc_id, x.item_id, x.edits) for share in (0.05, 0.3) for x in find_items(docs, items, share=share).collect()}
    assert got == {(0, 1, 0), (3, 2, 0), (4, 1, 0), (5, 3, 0)}
