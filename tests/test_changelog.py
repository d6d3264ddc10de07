"""A changelog that is merged from time to time gives the same state and opens few tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from halfstar.streaming import ratings as streams


def test_merged_changelog(spark, scratch_dir):
    rows = [(f"f{i:02d}", i, f"{i % 4}::{i % 3}::{1 + i % 5}::{i}") for i in range(22)]
    out = streams.StreamOutput(f"{scratch_dir}/out")
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    for first, stop in ((0, 9), (9, 22)):  # the second start takes up the first one's state
        for i in range(first, stop):
            lines.where(F.col("line_no") == i).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/landing")
        good = streams.good_lines(streams.line_stream(spark, f"{scratch_dir}/landing"))
        counts = good.groupBy("movie_id").agg(F.count("*").alias("n"), F.max("ts").alias("last_ts"))
        streams.run_to_end([streams._changelog(counts, out, "counts", ["movie_id"], {"availableNow": True}, merge_every=5)])
        state = streams.read_changelog(spark, out, "counts", ["movie_id"], "movie_id long, n long, last_ts long")
        want = {(m, len(range(m, stop, 3)), max(range(m, stop, 3))) for m in range(3)}
        assert {tuple(r) for r in state.collect()} == want
    opened = {path.split("/")[-3] for path in state.inputFiles()}
    assert opened == {"merged=000000000019", "batch=000000000020", "batch=000000000021"}
