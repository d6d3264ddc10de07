"""Repeated byte strings against a search from their definition."""

from __future__ import annotations

import random

import numpy as np

from halfstar.llm import substrings


def by_definition(rows: list[tuple], length: int) -> dict[int, tuple]:
    texts = sorted((i, (t or "").encode()) for i, t in rows)
    seen: set[bytes] = set()
    out = {}
    for i, data in texts:
        gone = bytearray(len(data))
        own = [data[p : p + length] for p in range(len(data) - length + 1)]
        for p, string in enumerate(own):
            if string in seen:
                gone[p : p + length] = b"\1" * length
        seen.update(own)
        runs = sum(1 for p in range(len(data)) if gone[p] and not (p and gone[p - 1]))
        out[i] = (len(data), sum(gone), runs, bytes(b for b, g in zip(data, gone) if not g))
    return out


def test_removed_bytes_are_those_that_earlier_documents_have(spark, monkeypatch):
    monkeypatch.setattr(substrings, "GROUP_BYTES", 3_000)  # several groups
    random_ = random.Random(3)
    passages = ["".join(random_.choices("abcdé ", k=random_.randint(40, 90))) for _ in range(12)]
    rows = [(i, "".join(random_.choice([random_.choice(passages), "".join(random_.choices("xyz", k=20))]) for _ in range(8))) for i in range(120)]
    rows += [(900, None), (901, ""), (902, passages[0][:49]), (903, rows[0][1]), (904, "a" * 5_000), (905, "a" * 60)]
    df = spark.createDataFrame([(i, t, "") for i, t in rows], "doc_id long, text string, data string").repartition(4)
    found = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in substrings.remove_repeats(df).collect()}
    assert found == by_definition(rows, 50)


def test_rows_of_one_id_or_none_keep_their_text(spark):
    text = "one sentence of more than fifty bytes that stands here again and again"
    df = spark.createDataFrame([(1, text), (1, text), (None, text), (None, text)], "doc_id long, text string")
    assert [r["n_removed"] for r in substrings.remove_repeats(df).collect()] == [0, 0, 0, 0]
    assert substrings.remove_repeats(df.limit(0)).count() == 0


def test_texts_of_one_id_lose_each_others_places(spark):
    long, other = "one sentence of more than fifty bytes that stands here twice", "and another one that is nowhere else in these few rows at all"
    df = spark.createDataFrame([(1, long), (2, long), (2, other), (2, "short"), (3, long)], "doc_id long, text string")
    found = sorted((r["doc_id"], r["n_bytes"], r["n_removed"]) for r in substrings.remove_repeats(df).collect())
    assert found == [(1, 60, 0), (2, 5, 5), (2, 60, 60), (2, 61, 60), (3, 60, 60)]


def test_every_string_holds_a_marked_position():
    data = np.frombuffer(random.Random(1).randbytes(3_000) + b"ab" * 500, np.uint8)
    at, _ = substrings.marked(data, 50, 16)
    assert all(((at >= p) & (at <= p + 34)).any() for p in range(len(data) - 49))


def test_long_repetitive_texts(spark):
    texts = ["a" * 4_000_000, "ab" * 500_000, "b" + "a" * 4_000_000, "x" * 49 + "ab" * 500_000]
    df = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    found = {r["doc_id"]: (r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in substrings.remove_repeats(df).collect()}
    assert found[0][:2] == found[1][:2] == (0, 0)
    assert found[2] == (4_000_000, 1, b"b") and found[3] == (1_000_000, 1, b"x" * 49)
