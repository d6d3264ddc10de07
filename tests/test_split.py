"""Usable ratings and hold-outs: where rows end up, and which held-out rows are warm."""

from __future__ import annotations

from pyspark.sql import functions as F

from halfstar.functions import seeded_order_key
from halfstar.operators import cleaning, split


def test_usable_ratings_of_a_user_lie_together(spark):
    rows = [(u, m, 3.0, 100 + m) for u in range(40) for m in range(20)]
    ratings = spark.createDataFrame([*rows, *rows, (None, 1, 4.0, 5), (None, 1, 4.0, 5)], "user_id long, movie_id long, rating double, ts long")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        found = cleaning.usable_ratings(ratings).withColumn("part", F.spark_partition_id()).collect()
    finally:
        spark.conf.set(setting, before)
    assert len(found) == len(rows) + 1
    assert len({r.part for r in found}) > 1
    assert len({(r.user_id, r.part) for r in found}) == 41


def test_sample_takes_the_first_rows_of_each_stratum(spark):
    rows = spark.createDataFrame([(u, m, 0.5 + (u * m) % 10 / 2) for u in range(90) for m in range(30)] + [(None, 3, 2.0)], "user_id long, movie_id long, rating double")
    found = split.stratified_sample(rows, 0.1, 7).withColumn("key", seeded_order_key(7)).collect()
    for stratum in {r.stratum for r in found}:
        own = sorted((r for r in found if r.stratum == stratum), key=lambda r: r.key)
        n = split.quota(len(own), 0.1)
        assert [r.held_out for r in own] == [True] * n + [False] * (len(own) - n)


def test_held_out_rows_are_warm_if_their_ids_occur_elsewhere(spark):
    rows = [(1, 1, False), (1, 2, True), (2, 1, True), (2, 1, True), (3, 2, False), (None, 1, True), (None, 1, False)]
    marked = split.mark_warm(spark.createDataFrame(rows, "user_id long, movie_id long, held_out boolean"))
    found = sorted(((r.user_id or 0, r.movie_id, r.held_out, r.user_seen, r.item_seen) for r in marked.collect()))
    assert found == [
        (0, 1, False, True, True), (0, 1, True, False, True), (1, 1, False, True, True), (1, 2, True, True, True),
        (2, 1, True, False, True), (2, 1, True, False, True), (3, 2, False, True, True),
    ]


def test_held_out_rows_are_read_without_ordering_all_rows_again(spark):
    rows = spark.range(5_000).selectExpr("id % 500 as user_id", "id div 500 as movie_id", "0.5 + id % 7 / 2 as rating")
    held = split.stratified_sample(rows, 0.2, 3).where("held_out")
    assert "md5" not in held._jdf.queryExecution().optimizedPlan().toString()
    assert held.count() == sum(split.quota(r["count"], 0.2) for r in rows.groupBy(split.stratum_column(split.stratum_breaks(rows))).count().collect())


def test_a_boundary_far_from_its_expected_place_is_found(spark):
    # Most rows share one pair of ids, and with it one place in the order, which is late.
    keys = spark.range(200).select(F.col("id").alias("user_id"), F.lit(1).alias("movie_id"), seeded_order_key(7, F.col("id"), F.lit(1)).alias("key"))
    last = keys.orderBy(F.desc("key")).first()
    rows = spark.createDataFrame([(u, 1, 3.0) for u in [*range(200), *[last.user_id] * 3_000]], "user_id long, movie_id long, rating double")
    found = split.stratified_sample(rows, 0.1, 7)
    assert found.count() == 3_200 and found.where("held_out").count() == 3_200
