"""Features from earlier ratings, merged duplicates and tastes, on small rows made for the tests."""

from __future__ import annotations

import itertools

from halfstar.operators import duplicates, tastes

RATINGS = "user_id long, movie_id long, rating double, ts long"
MOVIES = "movie_id long, title string, genres string"


def test_titles_that_differ_in_form_only_are_merged(spark):
    titles = ["Amélie (2001)", "Ame\u0301lie  (2001)", " AMÉLIE (2001) ", "Amélie", "amélie", "Amélie (2002)", "Amélie (٢٠٠١)", "amélie (٢٠٠١)"]
    movies = spark.createDataFrame([(9 - i, t, "A") for i, t in enumerate(titles)], MOVIES)
    replaced = duplicates.replaced_movies(movies)
    assert {tuple(r) for r in replaced.collect()} == {(9, 7), (8, 7)}
    ratings = spark.createDataFrame([(1, 9, 2.0, 50), (1, 8, 3.0, 50), (1, 7, 4.0, 40), (2, 9, 1.0, 5), (2, 77, 1.5, 6), (3, 4, 5.0, 1)], RATINGS)
    merged = duplicates.merged_ratings(ratings, replaced)
    assert {tuple(r) for r in merged.collect()} == {(1, 7, 3.0, 50, 8), (2, 7, 1.0, 5, 9), (2, 77, 1.5, 6, 77), (3, 4, 5.0, 1, 4)}
    left = duplicates.merged_catalogue(movies, replaced)
    assert left.count() == 6 and duplicates.replaced_movies(left).count() == 0


def test_unrated_movies_by_liked_genres(spark):
    genres = ["A", "B", "C", "D", "E"]
    sets = ["|".join(c) for n in (1, 2, 3) for c in itertools.combinations(genres, n)] + ["", "(no genres listed)", None, "B|A|B|"]
    movies = [(i, "M", sets[i % len(sets)]) for i in range(120)]
    ratings = [(u, m, 0.5 + (u * 5 + m * m) % 10 / 2, 1) for u in range(12) for m in range(0, 30, 1 + u % 4)] + [(99, 3, 4.0, 1)]
    found = {}
    for row in tastes.recommend_by_genre(spark.createDataFrame(ratings, RATINGS), spark.createDataFrame(movies, MOVIES), 7).collect():
        found.setdefault(row["user_id"], []).append((row["rank"], row["movie_id"], row["score"]))
    own = {i: {g for g in (text or "").split("|") if g in genres} for i, _, text in movies}
    rated = {r[1] for r in ratings}
    want = {}
    for user in {r[0] for r in ratings}:
        mine = [(m, r) for u, m, r, _ in ratings if u == user]
        mean = sum(r for _, r in mine) / len(mine)
        liking = {g: sum(r - mean for m, r in mine if g in own[m]) for g in genres}
        squares = sum(v * v for v in liking.values())
        if squares < 1e-12:
            continue
        scores = [(-round(sum(liking[g] for g in own[m]) / (len(own[m]) * squares) ** 0.5, 6), m) for m in own if own[m] and m not in rated]
        best = sorted(s for s in scores if s[0] < 0)[:7]
        if best:
            want[user] = [(rank, m, -s) for rank, (s, m) in enumerate(best, 1)]
    assert {user: sorted(rows) for user, rows in found.items()} == want and 99 not in found


def test_no_ratings_give_no_rows(spark):
    ratings, movies = spark.createDataFrame([], RATINGS), spark.createDataFrame([(1, "M (1999)", "A")], MOVIES)
    assert tastes.recommend_by_genre(ratings, movies).count() == 0
    assert duplicates.merged_ratings(ratings, duplicates.replaced_movies(movies)).count() == 0


def test_few_genre_sets_leave_a_task(spark):
    """Only sets that may be among the best are passed on, whether the sets are matched at once or in parts."""
    genres = [f"G{i}" for i in range(12)]
    sets = spark.createDataFrame([(i, list(c)) for i, c in enumerate(itertools.combinations(genres, 3))], "first_id long, genres array<string>")
    likings = spark.createDataFrame([(u, g, 0.1 + (u * 7 + i * i) % 11) for u in range(20) for i, g in enumerate(genres)], "user_id long, genre string, liking double")
    whole = tastes.best_sets(likings, sets, 4).collect()
    assert len(whole) == 20 * 4
    parts = {tuple(r)[:2] for r in tastes.best_sets(likings, sets, 4, sets_at_once=90).collect()}
    assert {tuple(r)[:2] for r in whole} <= parts and len(parts) <= 20 * 4 * 3
