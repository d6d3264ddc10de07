"""Readers for the four input tables.

The rating log and the catalogue are read from Parquet with declared schemas, so no
inference pass runs and only the columns a plan selects are read. Deliveries of raw
``::``-separated text are read either from Parquet tables of ``(file_name, line_no, line)`` or
straight from text files, which gives the same three columns.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

RATINGS_SCHEMA = "user_id bigint, movie_id bigint, rating double, ts bigint"
MOVIES_SCHEMA = "movie_id bigint, title string, genres string"
LINES_SCHEMA = "file_name string, line_no bigint, line string"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rating log: one row per rating given, copies and dirty rows included."""
    return spark.read.schema(RATINGS_SCHEMA).parquet(table_path(data_dir, "ratings"))


def read_panel_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings by the panel of frequent raters, in the form of the rating log."""
    return spark.read.schema(RATINGS_SCHEMA).parquet(table_path(data_dir, "panel_ratings"))


def read_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The movie catalogue: one row per movie id."""
    return spark.read.schema(MOVIES_SCHEMA).parquet(table_path(data_dir, "movies"))


def read_rating_lines_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered rating text lines with their file name and 1-based line number."""
    return spark.read.schema(LINES_SCHEMA).parquet(table_path(data_dir, "rating_lines"))


def read_movie_lines_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered catalogue text lines with their file name and 1-based line number."""
    return spark.read.schema(LINES_SCHEMA).parquet(table_path(data_dir, "movie_lines"))


def write_text_lines(lines: DataFrame, path: str) -> None:
    """Write ``(file_name, line_no, line)`` rows as one text file per file name, in folders ``file_name=...``.

    A file is written as a stream by the one task that its order takes, whatever its size.
    """
    dealt = lines.select("file_name", "line_no", "line").repartition("file_name").sortWithinPartitions("file_name", "line_no")
    dealt.select("file_name", "line").write.partitionBy("file_name").text(path)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files in folders ``file_name=...`` as ``(file_name, line_no, line)``.

    LF, CR LF or CR ends a line. Large files are read in blocks by many tasks: each numbers the
    lines of its blocks, and the lines of the blocks before are added from a table of counts.
    """
    files = spark.read.schema("line string, file_name string").text(path)
    raw = files.select("file_name", "line", "_metadata.file_path", F.col("_metadata.file_block_start").alias("start"))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, done = None, 0
        for batch in batches:
            numbers = []
            for own in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                block, done = (block, done + 1) if own == block else (own, 1)
                numbers.append(done)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(numbers, pa.int64())], [*batch.schema.names, "place"])

    placed = raw.mapInArrow(number, "file_name string, line string, file_path string, start long, place long")
    earlier = Window.partitionBy("file_path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    blocks = raw.groupBy("file_path", "start").count().select(
        "file_path", "start", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before")
    )
    return placed.join(blocks, ["file_path", "start"]).select("file_name", (F.col("before") + F.col("place")).alias("line_no"), "line")
