"""Source mixing: every row once, and every source within a block of its weight."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from halfstar.llm import mixing


def test_no_source_is_a_block_ahead_or_behind_its_given_weight(spark):
    random_ = random.Random(4)
    mixes = [{str(i): 10 ** random_.uniform(-3, 3) for i in range(random_.randint(1, 12))} for _ in range(40)]
    mixes += [{"a": 1.0, "b": 1e-6}, {str(i): 1.0 for i in range(300)}, {"a": 0.9, **{str(i): 0.00009 for i in range(1_000)}}]
    mixes += [{str(i): 2.0**-i for i in range(30)}, {"a": 0.33335, "b": 0.66665}]
    n = 60_000
    rows = []
    for m, mix in enumerate(mixes):
        ways, total = mixing.routes(mix), sum(mix.values())
        rows += [(m, name, int(mix[name] / total * n) + 3, ways[name]) for name in mix]
    turns = spark.createDataFrame(rows, "mix int, name string, n int, route array<double>")
    slots = turns.select("mix", "name", F.explode(F.expr("sequence(0, n)")).alias("turn"), "route").select(
        "mix", "name", mixing.slot_of(F.col("turn"), F.col("route")).alias("slot")
    )
    taken = defaultdict(list)
    for (m, name), part in slots.where(f"slot < {n}").toPandas().groupby(["mix", "name"]):
        taken[m].append(part["slot"].to_numpy())
        at = np.sort(part["slot"].to_numpy())
        share = mixes[m][name] / sum(mixes[m].values())
        ahead, behind = np.arange(1, len(at) + 1) - share * (at + 1), share * np.append(at, n) - np.arange(len(at) + 1)
        assert max(ahead.max(), behind.max()) < mixing.PARTS
    assert all(np.array_equal(np.sort(np.concatenate(taken[m])), np.arange(n)) for m in range(len(mixes)))


def test_mix_follows_the_weights_and_keeps_every_row(spark):
    rows = [(i, "x" * 100, "big" if i % 10 else "small") for i in range(5_000)]
    df = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], "doc_id long, text string, source string, slot long")
    mixed = mixing.mix_sources(df, {"big": 1, "small": 1}, block_bytes=1_000)
    ordered = mixing.in_mixed_order(mixed)
    assert ordered.columns == df.columns
    assert sorted(map(tuple, ordered.collect())) == sorted(map(tuple, df.collect()))
    taken = {"big": 0, "small": 0}
    for row in mixed.where("balanced").orderBy("slot", "before").collect():
        taken[row["mixed_source"]] += row["size"]
        assert abs(taken["big"] - taken["small"]) <= 2 * 1_100
    assert taken["small"] == 500 * 100


def test_odd_rows(spark):
    rows = [(1, None, None), (1, None, None), (None, "", ""), (2, "é" * 100_000, "b"), (3, "a", "c")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert mixing.in_mixed_order(mixing.mix_sources(df)).count() == len(rows)
    assert mixing.mix_sources(df.limit(0)).count() == 0


def test_very_many_sources_share_bundles(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MOST_SOURCES", 5)
    df = spark.range(100).selectExpr("id as doc_id", "'text' as text", "cast(id as string) as source")
    mixed = mixing.mix_sources(df)
    assert mixed.count() == 100 and mixed.select("mixed_source").distinct().count() <= 5


def test_sources_within_bundles_keep_their_given_weights(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MOST_SOURCES", 5)
    df = spark.range(40_000).selectExpr("id as doc_id", "'0123456789' as text", "cast(id % 20 as string) as source")
    weights = {str(i): 1.0 + i % 4 for i in range(20)}
    mixed = mixing.mix_sources(df, weights, block_bytes=300).where("balanced").orderBy("slot", "before")
    order = np.array([int(r[0]) for r in mixed.select("document.source").collect()])
    assert len(order) > 20_000
    for i in range(20):
        off = np.cumsum(order == i) - weights[str(i)] / sum(weights.values()) * np.arange(1, len(order) + 1)
        # A block has 30 documents; one turn of ten may be under way.
        assert np.abs(off).max() < 30 + 10


def test_a_weight_of_nothing_is_refused(spark):
    df = spark.createDataFrame([(1, "a", "x")], "doc_id long, source string, text string")
    for weight in (0, -1, float("nan"), float("inf")):
        with pytest.raises(ValueError):
            mixing.mix_sources(df, {"a": weight})
