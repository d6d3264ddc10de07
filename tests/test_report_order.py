"""Reports give the same rows in whatever order they first run over a folder, and write what they name."""

from __future__ import annotations

import pytest

from halfstar.jobs import models, prepare, profiles
from halfstar.plans.study import Study
from halfstar.sources.stages import StageStore

EFFECTS = (models.movie_effect, models.user_effect, models.month_effect, models.weekday_effect, models.release_year_effect, models.years_lapsed_effect, models.genre_score_effect)


@pytest.fixture()
def fresh(spark, data_root, scratch_dir, monkeypatch):
    """A study of the smallest folder without any written stage."""
    folder = f"{data_root}/sf0.001"
    study = Study(spark, folder, StageStore(spark, f"{scratch_dir}/stages"))
    for module in (prepare, models, profiles):
        monkeypatch.setattr(module, "study", lambda *_: study)
    return study, folder


def _rounded(df):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()), key=str)


def test_a_short_fit_first(spark, fresh):
    _, folder = fresh
    first = {job.__name__: _rounded(job(spark, folder)) for job in (EFFECTS[2], *EFFECTS[3:], *EFFECTS[:2])}
    assert {r["step"] for r in models.rating_study(spark, folder).collect()} == set(range(1, 11))
    assert models.predict_ratings(spark, folder).where("pred is not null").count() > 0
    stages = {row["key_name"] for row in models.regularized_effects(spark, folder).collect()}
    assert len(stages) == len(EFFECTS)
    assert {job.__name__: _rounded(job(spark, folder)) for job in EFFECTS} == first


def test_the_long_fit_first(spark, fresh, data_root):
    study, folder = fresh
    models.genre_score_effect(spark, folder).collect()
    fitted = study.fitted([0.0, 3.0])
    for i, job in enumerate(EFFECTS):
        alone = _rounded(study.fitted([0.0], i + 1).effect_table(i, 0.0))
        assert _rounded(job(spark, folder)) == alone == _rounded(fitted.effect_table(i, 0.0))


def test_profile_report_writes_every_table(spark, fresh):
    _, folder = fresh
    rows = profiles.profile_report(spark, folder).collect()
    assert [r["table_name"] for r in rows] == list(profiles.PROFILE_TABLES)
    for row in rows:
        assert spark.read.parquet(row["path"]).count() == row["n_rows"] > 0
    for name in ("release_year", "years_lapsed", "genre_score", "user"):
        trend = getattr(profiles, f"{name}_effect_trend")(spark, folder).collect()
        assert len(trend) == 80
        assert name == "genre_score" or any(r["fit"] is not None for r in trend)  # a small log has few scores
        assert all(r["lower"] <= r["fit"] <= r["upper"] for r in trend if r["se"] is not None)


def test_the_split_is_written_as_two_tables(spark, fresh):
    study, folder = fresh
    rows = prepare.validation_split(spark, folder)
    path = study.store.path("validation_split")
    for name in ("training", "validation"):
        part = spark.read.parquet(f"{path}/split={name}")
        assert part.count() == rows.where(f"split = '{name}'").count() > 0
