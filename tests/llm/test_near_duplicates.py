"""Near-duplicates against all pairs of small made texts, and odd rows."""

from __future__ import annotations

import random

import pytest

from halfstar.llm import near_duplicates
from halfstar.llm.graph import components


def all_pairs(rows: list[tuple], size: int, similar: int) -> dict[int, int]:
    """Smallest id that links reach, from every pair of full shingle sets."""
    sets = {}
    for i, text in rows:
        words = (text or "").lower().split()
        k = min(size, len(words))
        sets[i] = {tuple(words[a : a + k]) for a in range(len(words) - k + 1)} if words else set()
    reached = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= similar * len(sets[a] | sets[b]) and reached[a] != reached[b]:
                    reached[a] = reached[b] = min(reached[a], reached[b])
                    changed = True
    return reached


def copies(seed: int) -> list[tuple[int, str]]:
    """Made-up texts in groups of near copies of copies, some of them just below the threshold."""
    random_ = random.Random(seed)
    words = [f"w{i}" for i in range(500)]
    rows = []
    for _ in range(12):
        text = random_.choices(words, k=random_.randint(3, 120))
        for _ in range(random_.randint(1, 12)):
            rows.append(" ".join(text))
            text = [random_.choice(words) if random_.random() < 0.02 else w for w in text]
    random_.shuffle(rows)
    return list(enumerate(rows))


@pytest.mark.parametrize("size", [2, 5])
def test_components_equal_those_of_all_pairs(spark, size, monkeypatch):
    monkeypatch.setattr(near_duplicates, "PART", 400)  # several parts to a block
    rows = copies(size) + [(1000, None), (1001, ""), (1002, " \t\n"), (1003, "One"), (1004, "one"), (1005, "one two"), (1006, "x " * 30_000)]
    df = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, component int")
    found = near_duplicates.find_near_duplicates(df, size).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == all_pairs(rows, size, 80)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)


def test_repeated_and_null_rows(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (2, "A b c d e f"), (None, "a b c d e f"), (3, None)]
    df = spark.createDataFrame([(i, t, 5) for i, t in rows], "doc_id long, text string, copy_id int")
    found = near_duplicates.find_near_duplicates(df)
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in found.collect()) == [(0, 1), (1, 1), (1, 1), (2, 1), (3, 3)]
    kept = near_duplicates.drop_near_duplicates(df)
    assert kept.columns == df.columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 1, 3]
    assert near_duplicates.find_near_duplicates(df.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(500, i) for i in range(501, 700)]
    links = spark.createDataFrame([*chain, *star, (7, 7), (None, 8), (9, 3), (3, 9)], "a long, b long")
    found = {r["node"]: r["component"] for r in components(links).collect()}
    assert found == {**{i: 100 for i in range(100, 161)}, **{i: 500 for i in range(500, 700)}, 9: 3, 3: 3}
