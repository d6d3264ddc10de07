"""Column expressions for calendar, title, genre, bucket and hash-order features.

All are JVM-side built-ins, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts) -> Column:
    """UTC calendar date of epoch seconds, independent of the session time zone.

    The date is 1970-01-01 plus whole days, so no time-zone conversion takes place.
    """
    days = F.floor(_col(ts) / F.lit(SECONDS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_year(ts) -> Column:
    return F.year(utc_date(ts))


def utc_month(ts) -> Column:
    """Month 1-12 of the UTC instant."""
    return F.month(utc_date(ts))


def utc_weekday(ts) -> Column:
    """Weekday of the UTC instant, Monday 1 to Sunday 7."""
    return (F.weekday(utc_date(ts)) + 1).cast("int")


def release_year(title) -> Column:
    """The four characters before the title's last one, as a year if they are ASCII digits.

    ``'Ab (1995)'`` gives 1995; a trailing blank, a missing year or a short title gives NULL.
    """
    four = F.substring(_col(title), -5, 4)
    return F.when(four.rlike("^[0-9]{4}$"), four.cast("int"))


def genre_pieces(genres) -> Column:
    """Pipe-separated genres as an array, every piece kept as written.

    The pipe is escaped because ``split`` takes a regular expression. The limit -1 keeps
    empty pieces, so ``''`` gives one empty piece. NULL stays NULL, which ``explode_outer``
    turns into one NULL piece.
    """
    return F.split(_col(genres), r"\|", -1)


def rating_bucket(rating) -> Column:
    """Rating rounded to a whole star, an exact half to even (2.5 to 2, 3.5 to 4)."""
    return F.bround(_col(rating), 0).cast("int")


def seeded_order_key(seed: int, user_id="user_id", movie_id="movie_id") -> Column:
    """Lower-case hex MD5 of ``'<seed>:<user_id>:<movie_id>'``: a repeatable random order.

    Unlike ``rand`` or ``randomSplit``, the order depends only on the row's ids, never on
    partitioning or the order rows arrive in.
    """
    text = F.concat_ws(
        ":", F.lit(str(seed)), _col(user_id).cast("string"), _col(movie_id).cast("string")
    )
    return F.md5(text)
