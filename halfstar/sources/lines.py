"""Parsers for delivered ``::``-separated text lines.

Rating lines must be exactly ``user_id::movie_id::rating::ts``; every other line is
quarantined with the first reason it fails. Catalogue lines always split into exactly three
fields, the third keeping any further separators. Both parsers are pure column
expressions, so they run inside the scan's code-generated stage with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BOM = "﻿"
# Blank characters stripped from both ends of a rating line: space, tab, CR and LF.
LINE_BLANKS = " \t\r\n"
# Both patterns end with \z, since "$" would let a line break follow.
ID_PATTERN = r"\A[0-9]{1,18}\z"
# Ratings in [0.5, 5] on the half-star scale, as digits with an optional decimal part:
# 1 to 4 with a fraction of zeros or a five then zeros, 0.5, or 5 with zeros.
HALF_STAR_PATTERN = r"\A(0*[1-4](\.(0+|50*))?|0*0\.50*|0*5(\.0+)?)\z"

# Reasons, in the order they are checked.
REASONS = ("blank", "header", "field_count", "bad_id", "bad_time", "bad_rating")


def strip_bom(line: Column) -> Column:
    """Drops one leading byte-order mark."""
    return F.regexp_replace(line, "^" + BOM, "")


def prepare_rating_line(line: Column) -> Column:
    return F.btrim(strip_bom(line), F.lit(LINE_BLANKS))


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Every line with its typed fields and ``reason`` (NULL for a good line).

    Output: ``file_name, line_no, line, user_id, movie_id, rating, ts, reason``.
    """
    prepared = prepare_rating_line(F.col("line"))
    fields = F.split(prepared, "::", -1)
    first = F.get(fields, 0)
    u, m, r, t = (F.get(fields, i) for i in range(4))
    ids_ok = u.rlike(ID_PATTERN) & m.rlike(ID_PATTERN)
    reason = (
        F.when(prepared == "", "blank")
        .when(F.lower(first) == "userid", "header")
        .when(F.size(fields) != 4, "field_count")
        .when(~ids_ok, "bad_id")
        .when(~t.rlike(ID_PATTERN), "bad_time")
        .when(~r.rlike(HALF_STAR_PATTERN), "bad_rating")
    )
    good = reason.isNull()
    return lines.select(
        "file_name",
        "line_no",
        "line",
        F.when(good, u.try_cast("bigint")).alias("user_id"),
        F.when(good, m.try_cast("bigint")).alias("movie_id"),
        F.when(good, r.try_cast("double")).alias("rating"),
        F.when(good, t.try_cast("bigint")).alias("ts"),
        reason.alias("reason"),
    )


def good_rating_lines(lines: DataFrame) -> DataFrame:
    """Well-formed rating lines as typed ratings, repeated lines included."""
    return parse_rating_lines(lines).where(F.col("reason").isNull()).select(
        "file_name", "line_no", "user_id", "movie_id", "rating", "ts"
    )


def quarantined_rating_lines(lines: DataFrame) -> DataFrame:
    """Malformed rating lines, raw text unchanged, with the first reason each fails."""
    return parse_rating_lines(lines).where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "line", "reason"
    )


def parse_movie_lines(lines: DataFrame) -> DataFrame:
    """Catalogue lines split at the first two ``::`` into id, title and genres.

    Missing fields are empty strings; the id is the first field without surrounding spaces
    and tabs, as a number if it is 1 to 18 ASCII digits, else NULL.
    """
    fields = F.split(strip_bom(F.col("line")), "::", 3)
    raw_id = F.btrim(F.coalesce(F.get(fields, 0), F.lit("")), F.lit(" \t"))
    return lines.select(
        "file_name",
        "line_no",
        F.when(raw_id.rlike(ID_PATTERN), raw_id.try_cast("bigint")).alias("movie_id"),
        F.coalesce(F.get(fields, 1), F.lit("")).alias("title"),
        F.coalesce(F.get(fields, 2), F.lit("")).alias("genres"),
    )
