"""The rating study as resumable stages.

``Study`` wires the operators into the three stages of the analysis and writes every
intermediate table to a ``StageStore`` keyed by the input files:

1. prepare: usable ratings and their quarantine, the validation split, genre statistics,
   genre scores, the feature tables and the exploded training genres;
2. effects: eight unregularized models, the tuning split, the penalty sweep, the tuned
   model and its seven effect tables;
3. factors: ALS user and movie factors and their validation score, then the leaderboard.

Each table is built at most once per input: a rerun, or any later report over the same
inputs, reads the committed stage back instead of recomputing it, and a run that stopped
resumes from the last committed stage.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.operators import cleaning, effects, evaluate, factors, features, split
from halfstar.sources.stages import StageStore
from halfstar.sources.tables import read_movies, read_ratings, table_path

VALIDATION_P, VALIDATION_SEED = 0.1, 1
TUNING_P, TUNING_SEED = 0.2, 2
SWEEP_LAMBDAS = [float(x) for x in range(1, 11)]
FACTOR_RANK, FACTOR_PASSES, FACTOR_REG, FACTOR_SEED = 10, 20, 0.15, 1

SPLIT_COLUMNS = ["split", *features.FEATURE_COLUMNS]
MODEL_NAMES = ["mean"] + [name for name, _ in effects.STAGES]


class Study:
    """All stages of the analysis of one rating log and catalogue."""

    def __init__(
        self, spark: SparkSession, data_dir: str, store: StageStore | None = None,
        ratings: DataFrame | None = None, movies: DataFrame | None = None,
    ):
        """``ratings`` and ``movies`` replace the folder's tables; they need a ``store`` of their own."""
        self.spark = spark
        self._ratings, self._movies = ratings, movies
        self.data_dir = data_dir
        self.store = store or StageStore.for_inputs(
            spark, [table_path(data_dir, "ratings"), table_path(data_dir, "movies")]
        )

    # Inputs.
    def ratings(self) -> DataFrame:
        return read_ratings(self.spark, self.data_dir) if self._ratings is None else self._ratings

    def movies(self) -> DataFrame:
        return read_movies(self.spark, self.data_dir) if self._movies is None else self._movies

    # Stage 1: prepare.
    def usable(self) -> DataFrame:
        return self.store.table("clean_ratings", lambda: cleaning.usable_ratings(self.ratings()))

    def quarantine(self) -> DataFrame:
        return self.store.table(
            "rating_quarantine", lambda: cleaning.rating_quarantine(self.ratings())
        )

    def validation_marked(self) -> DataFrame:
        """Usable ratings with ``stratum``, ``held_out``, ``user_seen``, ``item_seen`` and ``split``.

        Cold held-out rows return to training. The partitions ``split=training`` and
        ``split=validation`` are the two tables of the split.
        """

        def build():
            sampled = split.stratified_sample(self.usable(), VALIDATION_P, VALIDATION_SEED)
            warm = F.col("held_out") & F.col("user_seen") & F.col("item_seen")
            return split.mark_warm(sampled, rows=self.usable()).withColumn("split", F.when(warm, "validation").otherwise("training"))

        return self.store.table("validation_split", build, partition_by=["split"])

    def split_rows(self) -> DataFrame:
        """``(user_id, movie_id, rating, ts, split)`` of all usable ratings."""
        return self.validation_marked().select("user_id", "movie_id", "rating", "ts", "split")

    def training_rows(self) -> DataFrame:
        return self.split_rows().where(F.col("split") == "training")

    def genre_stats(self) -> DataFrame:
        return self.store.table(
            "genre_stats", lambda: features.genre_statistics(self.training_rows(), self.movies())
        )

    def genre_scores(self) -> DataFrame:
        return self.store.table(
            "movie_genre_score",
            lambda: features.movie_genre_scores(self.training_rows(), self.movies(), self.genre_stats()),
        )

    def features(self) -> DataFrame:
        """Feature rows of both splits, written as one table partitioned by ``split``.

        The partitions ``split=training`` and ``split=validation`` are the training and
        validation feature tables; reading one prunes the other.
        """

        def build():
            per_movie = features.movie_features(self.movies(), self.genre_scores())
            return features.feature_rows(self.split_rows(), per_movie)

        return self.store.table("features", build, partition_by=["split"]).select(*SPLIT_COLUMNS)

    def training(self) -> DataFrame:
        return self.features().where(F.col("split") == "training")

    def validation(self) -> DataFrame:
        return self.features().where(F.col("split") == "validation")

    def exploded(self) -> DataFrame:
        return self.store.table(
            "explode_genres", lambda: features.explode_genres(self.training(), self.movies())
        )

    # Stage 2: additive effects.
    def _materializer(self, prefix: str):
        return lambda name, df: self.store.table(f"{prefix}{name}", lambda: df)

    @cached_property
    def mu(self) -> float:
        row = self.store.table(
            "global_mean",
            lambda: self.training().agg(F.avg("rating").alias("mu"), F.count(F.lit(1)).alias("n")),
        ).first()
        return row.mu

    def fitted(self, lambdas: Sequence[float], upto: int | None = None) -> effects.EffectsModel:
        """The first ``upto`` stages (default: all) fitted on all training rows, each penalty by itself.

        Effect tables are written, so a longer fit takes up those of a shorter one.
        """
        return effects.fit_effects(self.training(), lambdas, effects.STAGES[:upto], self._materializer("fit_"), mu=self.mu)

    @cached_property
    def final(self) -> effects.EffectsModel:
        """All seven stages without a penalty and, if one could be scored, with the best penalty."""
        return self.fitted([0.0] if self.best_lam is None else [0.0, self.best_lam])

    def tuning(self) -> DataFrame:
        """Training feature rows split into ``tuning_fit`` and ``tuning_test``; cold rows dropped."""

        def build():
            return split.holdout(
                self.training().drop("split"), TUNING_P, TUNING_SEED, cold="drop",
                names=("tuning_fit", "tuning_test"),
            ).select(*SPLIT_COLUMNS)

        return self.store.table("tuning_split", build)

    def sweep(self, unseen: str = "null") -> DataFrame:
        """``(lam, rmse, n, n_scored)`` on the tuning test rows for each penalty 1 to 10.

        With ``unseen="zero"`` a key value without rows to fit has effect 0 instead of no prediction.
        """

        def build():
            t = self.tuning()
            fit = t.where(F.col("split") == "tuning_fit")
            test = t.where(F.col("split") == "tuning_test")
            m = effects.fit_effects(
                fit, SWEEP_LAMBDAS, materialize=self._materializer("tuning_"),
                mu=effects.global_mean(fit),
            )
            scored = m.with_effects(test, SWEEP_LAMBDAS)
            preds = scored.select(
                "rating",
                *[m.prediction(lam, len(effects.STAGES), unseen).alias(f"p{i}") for i, lam in enumerate(SWEEP_LAMBDAS)],
            )
            res = evaluate.rmse_columns(preds, [f"p{i}" for i in range(len(SWEEP_LAMBDAS))])
            lam_of = F.element_at(
                F.array(*[F.lit(x) for x in SWEEP_LAMBDAS]),
                F.regexp_extract("pred_col", r"p(\d+)", 1).cast("int") + 1,
            )
            return res.select(lam_of.alias("lam"), "rmse", "n", "n_scored")

        return self.store.table("lambda_sweep" if unseen == "null" else f"lambda_sweep_{unseen}", build)

    def best(self, unseen: str = "null") -> DataFrame:
        """``(lam, rmse)``: lowest non-null tuning RMSE, the smaller penalty on a tie."""
        return (
            self.sweep(unseen)
            .where(F.col("rmse").isNotNull())
            .orderBy(F.col("rmse"), F.col("lam"))
            .limit(1)
            .select("lam", "rmse")
        )

    @cached_property
    def best_lam(self) -> float | None:
        row = self.best().first()
        return None if row is None else float(row.lam)

    def effects_report(self) -> DataFrame:
        """Nine models scored on validation: the mean, seven stage prefixes and the tuned one."""

        def build():
            n_stages = len(effects.STAGES)
            model = self.final
            preds = [model.prediction(0.0, k) for k in range(n_stages + 1)]
            best = F.lit(None).cast("double") if self.best_lam is None else F.lit(self.best_lam)
            preds.append(best if self.best_lam is None else model.prediction(self.best_lam, n_stages))
            names = [f"p{i}" for i in range(1, len(preds) + 1)]
            scored = model.with_effects(self.validation(), model.lambdas)
            scores = evaluate.rmse_columns(scored.select("rating", *[c.alias(name) for c, name in zip(preds, names)]), names)
            step = F.regexp_extract("pred_col", r"p(\d+)", 1).cast("int")
            models = F.array(*[F.lit(n) for n in [*MODEL_NAMES, "regularized"]])
            return scores.select(
                step.alias("step"), F.element_at(models, step).alias("model"),
                F.when(step <= n_stages + 1, 0.0).otherwise(best).alias("lam"), "rmse", "n", "n_scored",
            )

        return self.store.table("effects_report", build)

    # Stage 3: factors.
    @cached_property
    def factor_model(self) -> factors.FactorModel:
        """Biases and factors of all training users and movies.

        Both sides of one fit are one table, so that a reader never mixes those of two.
        """

        def build():
            fitted = factors.fit_factors(self.training(), FACTOR_RANK, FACTOR_PASSES, FACTOR_REG, FACTOR_SEED)
            sides = [side.select(F.lit(kind).alias("kind"), "*") for kind, side in (("user", fitted.users), ("movie", fitted.items))]
            return sides[0].unionByName(sides[1])

        both = self.store.table("factors", build)
        users, movies = (both.where(F.col("kind") == kind).drop("kind") for kind in ("user", "movie"))
        return factors.FactorModel(self.mu, users, movies)

    def factor_predictions(self) -> DataFrame:
        return self.factor_model.predict(self.validation().select("user_id", "movie_id", "rating"))

    def factor_report(self) -> DataFrame:
        def build():
            r = evaluate.rmse(self.factor_predictions())
            return r.select(
                F.lit("factorization").alias("model"),
                F.lit(FACTOR_RANK).alias("factor_rank"),
                F.lit(FACTOR_PASSES).alias("passes"),
                "n",
                "rmse",
            )

        return self.store.table("factor_report", build)

    def leaderboard(self) -> DataFrame:
        def build():
            scores = self.effects_report().select("step", "model", "rmse").unionByName(
                self.factor_report().select(F.lit(10).alias("step"), "model", "rmse")
            )
            return evaluate.leaderboard(scores)

        return self.store.table("model_leaderboard", build)
