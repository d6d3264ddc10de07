"""Jobs that take delivered rating lines as a stream.

The table of delivered lines is replayed into a landing folder in arrival order, in two waves.
The stream runs until it has caught up with the first wave, stops, and is started again from
its checkpoint after the second one lands. The result is read back from the stream's sinks, so
it shows that batches and restarts lose and double nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.jobs.context import study
from halfstar.jobs.deliveries import RATING_LINE_CHECKS_CTE, READ_RATING_LINES_SQL, SCORE_RATING_DELIVERY_SQL, score_lines
from halfstar.jobs.prepare import GENRE_PIECES_CTE
from halfstar.sources.stages import checkpoint_root
from halfstar.sources.tables import read_rating_lines_table
from halfstar.streaming import ratings as streams

STREAM_LATEST_RATINGS_SQL = f"""WITH {RATING_LINE_CHECKS_CTE}
SELECT user_id, movie_id, rating, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                               ORDER BY ts DESC, file_name DESC, line_no DESC) AS rn
  FROM good
) WHERE rn = 1"""

STREAM_MOVIE_STATS_SQL = f"""WITH {RATING_LINE_CHECKS_CTE}
SELECT movie_id, count(*) AS n, avg(rating) AS avg_rating, max(ts) AS last_ts
FROM good GROUP BY movie_id"""

STREAM_DAILY_RATING_COUNTS_SQL = f"""WITH {RATING_LINE_CHECKS_CTE}
SELECT DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER) AS rating_date, count(*) AS n,
       avg(rating) AS avg_rating
FROM good GROUP BY ALL"""

STREAM_GENRE_STATS_SQL = f"""WITH {RATING_LINE_CHECKS_CTE},
{GENRE_PIECES_CTE}
SELECT p.genre, count(*) AS n, avg(g.rating) AS avg_rating
FROM good g LEFT JOIN pieces p ON g.movie_id = p.movie_id
GROUP BY p.genre"""

STREAM_RATING_INGEST_SQL = READ_RATING_LINES_SQL
STREAM_RATING_SCORING_SQL = SCORE_RATING_DELIVERY_SQL

FILES_PER_BATCH = 32
TRIGGER = {"availableNow": True}
#: Keeps a stream's state on the executors' disks, so that it may outgrow their memory.
STATE_STORE = (
    "spark.sql.streaming.stateStore.providerClass",
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
)


def _waves(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """The delivered lines in arrival order, cut in the middle of the middle file."""
    lines = read_rating_lines_table(spark, data_dir)
    files = lines.select("file_name").distinct().orderBy("file_name")
    middle = files.offset(files.count() // 2).first()
    if middle is None:
        return [lines]
    own = F.col("file_name") == middle[0]
    half = lines.where(own).agg(F.percentile_approx("line_no", 0.5)).first()[0]
    first = (F.col("file_name") < middle[0]) | (own & (F.col("line_no") <= half))
    return [lines.where(first), lines.where(~first)]


def _run(spark: SparkSession, data_dir: str, start) -> streams.StreamOutput:
    run = f"{checkpoint_root(spark)}/halfstar-streams/run-{uuid.uuid4().hex}"
    landing = f"{run}/landing"
    out = streams.StreamOutput(f"{run}/out")
    before = spark.conf.get(STATE_STORE[0], None)
    spark.conf.set(*STATE_STORE)
    try:
        for wave in _waves(spark, data_dir):
            wave.repartitionByRange("file_name", "line_no").write.mode("append").parquet(landing)
            lines = streams.line_stream(spark, landing, files_per_batch=FILES_PER_BATCH)
            streams.run_to_end(start(lines, out))
    finally:
        spark.conf.unset(STATE_STORE[0]) if before is None else spark.conf.set(STATE_STORE[0], before)
    return out


def stream_rating_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good delivered lines, appended exactly once across a restart."""
    out = _run(spark, data_dir, lambda lines, out: streams.start_rating_ingest(lines, out, TRIGGER))
    return spark.read.parquet(out.path("ratings"))


def stream_latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest delivered rating of each user and movie."""
    out = _run(spark, data_dir, lambda lines, out: streams.start_latest_ratings(lines, out, TRIGGER))
    return streams.read_changelog(
        spark, out, "latest_ratings", ["user_id", "movie_id"],
        "user_id bigint, movie_id bigint, rating double, ts bigint",
    )


def stream_movie_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean rating and latest time per movie over all delivered lines."""
    out = _run(spark, data_dir, lambda lines, out: streams.start_movie_stats(lines, out, TRIGGER))
    return streams.read_changelog(
        spark, out, "movie_stats", ["movie_id"], "movie_id bigint, n bigint, avg_rating double, last_ts bigint"
    )


def stream_daily_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings per UTC day; a late line counts toward its own day."""
    out = _run(spark, data_dir, lambda lines, out: streams.start_daily_counts(lines, out, TRIGGER))
    return streams.read_changelog(
        spark, out, "daily_counts", ["rating_date"], "rating_date date, n bigint, avg_rating double"
    )


def stream_genre_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating and count per genre of the catalogue."""
    movies = study(spark, data_dir).movies()
    out = _run(spark, data_dir, lambda lines, out: streams.start_genre_stats(lines, movies, out, TRIGGER))
    return streams.read_changelog(spark, out, "genre_stats", ["genre"], "genre string, n bigint, avg_rating double")


def stream_rating_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every good delivered line scored by the tuned additive model."""
    s = study(spark, data_dir)
    s.final
    s.genre_scores()
    out = _run(
        spark, data_dir,
        lambda lines, out: streams.start_rating_scoring(lines, lambda good: score_lines(s, good), out, TRIGGER),
    )
    return spark.read.parquet(out.path("scores"))
