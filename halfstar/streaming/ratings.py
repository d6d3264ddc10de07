"""Structured Streaming jobs over delivered rating lines.

Deliveries land in a folder as Parquet files of ``(file_name, line_no, line)`` rows. Every job reads that folder as a file
stream, parses lines with the batch parser, and keeps its progress in a checkpoint, so a
stopped job restarts where it left off and every line is processed exactly once.

* Append jobs (ingest, scoring) write through Spark's file sink, whose commit log makes
  each micro-batch land exactly once; bad lines go to a quarantine sink of their own.
* Aggregating jobs (latest rating, movie statistics, daily counts, genre statistics) keep
  running state in the state store and emit updated rows each micro-batch. The updates go
  to a changelog written once per batch id, so a replayed batch never doubles; the current
  result is, per key, the row of the latest batch. From time to time the changelog is merged
  into one table, so reading it stays cheap.

No watermark is set on the daily counts: a late line counts toward its own day however
late it arrives, and there is one state row per calendar day.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from halfstar.functions import genre_pieces, utc_date
from halfstar.operators.merge import newest_lines
from halfstar.sources.lines import parse_rating_lines
from halfstar.sources.stages import StageStore, list_dir
from halfstar.sources.tables import LINES_SCHEMA

#: Batches of a changelog after which its state is written as one table.
MERGE_EVERY = 16


def line_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Delivered lines as a stream from Parquet files of ``(file_name, line_no, line)``."""
    return (
        spark.readStream.schema(LINES_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )


def good_lines(lines: DataFrame) -> DataFrame:
    return parse_rating_lines(lines).where(F.col("reason").isNull()).select(
        "file_name", "line_no", "user_id", "movie_id", "rating", "ts"
    )


def bad_lines(lines: DataFrame) -> DataFrame:
    return parse_rating_lines(lines).where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "line", "reason"
    )


@dataclass
class StreamOutput:
    """Where a streaming job keeps its results and progress."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def checkpoint(self, name: str) -> str:
        return self.path(f"_checkpoints/{name}")


def _append(df: DataFrame, out: StreamOutput, name: str, trigger: dict) -> StreamingQuery:
    return (
        df.writeStream.format("parquet")
        .option("path", out.path(name))
        .option("checkpointLocation", out.checkpoint(name))
        .outputMode("append")
        .trigger(**trigger)
        .start()
    )


def _batches(spark: SparkSession, root: str, kind: str) -> list[int]:
    """Ids of the changelog's ``kind`` tables, ascending."""
    return [int(name.partition("=")[2]) for name in list_dir(spark, root) if name.startswith(f"{kind}=")]


def _changes(store: StageStore, upto: int | None = None) -> DataFrame | None:
    """The newest merged state and the batches written after it, all up to batch ``upto``."""
    within = lambda kind: [i for i in _batches(store.spark, store.root, kind) if upto is None or i <= upto]
    merged = max((i for i in within("merged") if store.has(f"merged={i:012d}")), default=None)
    names = [] if merged is None else [f"merged={merged:012d}"]
    names += [f"batch={i:012d}" for i in within("batch") if merged is None or i > merged]
    paths = [path for path in map(store.path, names) if path]
    return store.spark.read.parquet(*paths) if paths else None


def _newest(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the row of the latest batch."""
    values = [c for c in rows.columns if c not in keys and c != "batch_id"]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct("batch_id", *values), "batch_id").alias("v"))
    return newest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in (*values, "batch_id")])


def _changelog(df: DataFrame, out: StreamOutput, name: str, keys: list[str], trigger: dict, merge_every: int = MERGE_EVERY) -> StreamingQuery:
    """Update-mode aggregation whose updates are written once per batch id.

    Every ``merge_every`` batches the state so far is written as one table, so that a reader opens
    that table and fewer than ``merge_every`` batches, however long the stream has run.
    """
    store = StageStore(df.sparkSession, out.path(name))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        stage, merged = f"batch={batch_id:012d}", f"merged={batch_id:012d}"
        if not store.has(stage):
            store.write(stage, batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")))
        if (batch_id + 1) % merge_every == 0 and not store.has(merged):
            store.write(merged, _newest(_changes(store, batch_id), keys))

    return (
        df.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", out.checkpoint(name))
        .outputMode("update")
        .trigger(**trigger)
        .start()
    )


def read_changelog(spark: SparkSession, out: StreamOutput, name: str, keys: list[str], schema: str) -> DataFrame:
    """Current state of a changelog: per key, the row of the latest batch."""
    rows = _changes(StageStore(spark, out.path(name)))
    return spark.createDataFrame([], schema) if rows is None else _newest(rows, keys).drop("batch_id")


def start_rating_ingest(lines: DataFrame, out: StreamOutput, trigger: dict) -> list[StreamingQuery]:
    """Appends good lines to ``ratings`` and bad lines to ``quarantine``, exactly once."""
    return [
        _append(good_lines(lines), out, "ratings", trigger),
        _append(bad_lines(lines), out, "quarantine", trigger),
    ]


def start_latest_ratings(lines: DataFrame, out: StreamOutput, trigger: dict) -> list[StreamingQuery]:
    """Newest good line per (user_id, movie_id); equal times go to the later arrival."""
    return [_changelog(newest_lines(good_lines(lines)), out, "latest_ratings", ["user_id", "movie_id"], trigger)]


def start_movie_stats(lines: DataFrame, out: StreamOutput, trigger: dict) -> list[StreamingQuery]:
    """Running count, mean rating and latest time per movie over every good line."""
    stats = good_lines(lines).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("rating").alias("avg_rating"), F.max("ts").alias("last_ts")
    )
    return [_changelog(stats, out, "movie_stats", ["movie_id"], trigger)]


def start_daily_counts(lines: DataFrame, out: StreamOutput, trigger: dict) -> list[StreamingQuery]:
    """Good lines and their mean rating per UTC day of ``ts``; late lines count to their day."""
    daily = good_lines(lines).groupBy(utc_date("ts").alias("rating_date")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("rating").alias("avg_rating")
    )
    return [_changelog(daily, out, "daily_counts", ["rating_date"], trigger)]


def start_genre_stats(
    lines: DataFrame, movies: DataFrame, out: StreamOutput, trigger: dict
) -> list[StreamingQuery]:
    """Running count and mean rating per genre piece; a line counts once per piece.

    The catalogue is a static table joined to each micro-batch; an unknown movie or NULL
    genres give one NULL piece.
    """
    pieces = movies.select("movie_id", genre_pieces("genres").alias("pieces"))
    rows = good_lines(lines).join(pieces, "movie_id", "left").select(
        "rating", F.explode_outer("pieces").alias("genre")
    )
    stats = rows.groupBy("genre").agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("avg_rating"))
    return [_changelog(stats, out, "genre_stats", ["genre"], trigger)]


def start_rating_scoring(lines: DataFrame, score, out: StreamOutput, trigger: dict) -> list[StreamingQuery]:
    """Scores good lines with ``score`` (a function of a DataFrame of good lines, fixed
    before the stream starts) and quarantines bad lines; both sinks are exactly once."""
    return [
        _append(score(good_lines(lines)), out, "scores", trigger),
        _append(bad_lines(lines), out, "quarantine", trigger),
    ]


def run_to_end(queries: list[StreamingQuery]) -> None:
    """Waits until every query has processed all available input, then stops it."""
    for q in queries:
        q.awaitTermination()
        if q.exception():
            raise q.exception()
