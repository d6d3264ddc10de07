"""Edge cases of parsers, profiles, trends and fits, and stages that outlive their session."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

import pytest

from halfstar.jobs import models, prepare
from halfstar.operators.profile import correlations, student_t_two_sided
from halfstar.operators.trend import local_trend, spline_trend
from halfstar.sources.lines import parse_movie_lines, parse_rating_lines
from halfstar.sources.tables import read_text_lines, write_text_lines

RATINGS = "user_id bigint, movie_id bigint, rating double, ts bigint"
MOVIES = "movie_id bigint, title string, genres string"


@pytest.mark.parametrize(
    "line,reason",
    [
        ("1::2::4.5::100", None), ("﻿ 1::2::4::100\r", None), ("12\n::5::4::100", "bad_id"), ("1::5\r::4::100", "bad_id"),
        ("1::5::4::100\u0085", "bad_time"), ("1::5::4::100 ", "bad_time"), ("1::5::4\n::100", "bad_rating"), ("1::5::4", "field_count"),
    ],
)
def test_rating_lines_are_taken_to_their_very_end(spark, line, reason):
    row = parse_rating_lines(spark.createDataFrame([("f", 1, line)], "file_name string, line_no bigint, line string")).first()
    assert row["reason"] == reason
    assert (row["user_id"] is None) == (reason is not None)


@pytest.mark.parametrize("line,movie_id", [("12::A::B", 12), (" 12\t::A::B", 12), ("12\r", None), ("12\u0085::A::B", None), ("", None)])
def test_catalogue_ids(spark, line, movie_id):
    lines = spark.createDataFrame([("f", 1, line)], "file_name string, line_no bigint, line string")
    assert parse_movie_lines(lines).first()["movie_id"] == movie_id


def test_a_constant_column_has_no_correlation(spark):
    df = spark.createDataFrame([(1.0, 7.0, 2.0), (2.0, 7.0, 1.0), (3.0, 7.0, 4.0), (4.0, 7.0, 3.0), (5.0, 7.0, 5.0)], "a double, b double, c double")
    found = {(r["col_a"], r["col_b"]): r["r"] for r in correlations(df, ["a", "b", "c"]).collect()}
    assert found[("a", "b")] is None and found[("b", "c")] is None
    assert found[("a", "c")] == pytest.approx(0.8)


def test_p_value_with_very_many_rows():
    assert student_t_two_sided(0.5, 1e12) == pytest.approx(0.6170750774519738, abs=1e-9)
    assert student_t_two_sided(2.0, 0.999e6) == pytest.approx(student_t_two_sided(2.0, 1.001e6), rel=1e-6)


def test_trends_of_few_points_and_of_a_line(spark):
    two = local_trend(spark.createDataFrame([(1.0, 2.0), (2.0, 3.0)], "x double, y double"), "x", "y").collect()
    assert len(two) == 80 and all(r["fit"] is None and r["lower"] is None for r in two)
    line = spark.createDataFrame([(float(i), 3.0 + 0.5 * i) for i in range(40)], "x double, y double")
    for trend in (local_trend, spline_trend):
        assert all(r["fit"] == pytest.approx(3.0 + 0.5 * r["x"], abs=1e-4) for r in trend(line, "x", "y").collect())


def small_tables(spark, folder: str, shift: float = 0.0) -> None:
    """Made-up ratings of which no penalty can be scored: every user rates once."""
    rows = [(u, u % 3, 0.5 + (u + shift) % 9 / 2, 1_100_000_000 + u * 10_000_000) for u in range(12)]
    spark.createDataFrame(rows, RATINGS).write.mode("overwrite").parquet(f"{folder}/ratings.parquet")
    spark.createDataFrame([(m, f"M{m} (199{m})", "A|B") for m in range(3)], MOVIES).write.mode("overwrite").parquet(f"{folder}/movies.parquet")
    lines = spark.createDataFrame([("f", 1, "1::2::4::1200000000")], "file_name string, line_no bigint, line string")
    lines.write.mode("overwrite").parquet(f"{folder}/rating_lines.parquet")


def test_changed_tables_are_noticed(spark, tmp_path):
    folder = str(tmp_path)
    small_tables(spark, folder)
    before = models.global_mean_rating(spark, folder).first()["mu"]
    small_tables(spark, folder, shift=4.0)
    changed = prepare.clean_ratings(spark, folder).agg({"rating": "avg"}).first()[0]
    assert models.global_mean_rating(spark, folder).first()["mu"] == pytest.approx(changed)
    assert changed != before


def test_a_later_session_takes_up_written_stages(tmp_path, data_root):
    program = """
import sys
from pyspark.sql import SparkSession
from halfstar.jobs import prepare
from halfstar.sources.stages import StageStore
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "2").config("spark.checkpoint.dir", sys.argv[1]).getOrCreate())
written = []
write = StageStore.write
StageStore.write = lambda self, name, *a, **b: written.append(name) or write(self, name, *a, **b)
print("ROWS", prepare.prepare_features(spark, sys.argv[2]).count(), len(written))
"""
    env = os.environ | {"PYTHONPATH": str(Path(__file__).resolve().parents[1])}
    run = lambda: subprocess.run(
        [sys.executable, "-c", program, f"{tmp_path}/shared", f"{data_root}/sf0.001"], env=env, capture_output=True, text=True, check=True
    ).stdout.partition("ROWS")[2].split()
    first, second = run(), run()
    assert first[0] == second[0] and int(first[1]) > 0 and second[1] == "0"


def test_text_files_keep_their_line_numbers(spark, tmp_path):
    lines = [(name, i, f"{name} line {i}" * (i % 5)) for name in ("a b", "2020") for i in range(1, 4_000)]
    write_text_lines(spark.createDataFrame(lines, "file_name string, line_no bigint, line string"), f"{tmp_path}/text")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")  # many blocks to a file
    try:
        assert sorted(map(tuple, read_text_lines(spark, f"{tmp_path}/text").collect())) == sorted(lines)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
