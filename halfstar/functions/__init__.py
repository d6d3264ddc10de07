"""Column expressions shared by the operators; all are built-in Spark SQL functions."""

from halfstar.functions.features import (
    genre_pieces,
    rating_bucket,
    release_year,
    seeded_order_key,
    utc_date,
    utc_month,
    utc_weekday,
    utc_year,
)

__all__ = [
    "genre_pieces",
    "rating_bucket",
    "release_year",
    "seeded_order_key",
    "utc_date",
    "utc_month",
    "utc_weekday",
    "utc_year",
]
