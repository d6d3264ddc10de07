"""Additive effect models: a global mean plus one shrunken mean residual per key.

Fitting makes one sequential pass over the stages. Residuals start as ``rating - mu``; at
each stage ``effect(v) = sum(residual) / (count + lambda)`` per key value ``v``, and every
row's residual drops by its effect. A NULL key value is a group of its own and matches NULL
when scoring. ``mu`` is never shrunk and predictions are never clamped.

Several penalties are fitted together, so a sweep over ten penalties costs the same seven
aggregations as a single fit. Each effect table is materialized (cutting the lineage, which would
otherwise double with every stage), and joined back with a broadcast when its size, counted on the
materialized table, fits the broadcast budget. Rows with a key of more values, such as the user, are
dealt by that key before they get a residual for each penalty, so they are shuffled as they are
and not once per penalty.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The seven stages of the full model, in fitting order: (model name, key column).
STAGES = (
    ("movie", "movie_id"),
    ("user", "user_id"),
    ("month", "rating_month"),
    ("weekday", "rating_weekday"),
    ("release_year", "release_year"),
    ("years_lapsed", "years_lapsed"),
    ("genre_score", "genre_score"),
)

# Keys with few values, however many ratings there are.
FEW_VALUED = frozenset({"rating_month", "rating_weekday", "release_year", "years_lapsed", "genre_score"})

BROADCAST_BYTES = 32 * 1024 * 1024

Materialize = Callable[[str, DataFrame], DataFrame]


def checkpointed(name: str, df: DataFrame) -> DataFrame:
    """Default materialization: a reliable checkpoint in the shared checkpoint folder."""
    return df.checkpoint(eager=True)


def tag(lam: float) -> str:
    return f"{lam:g}".replace(".", "_").replace("-", "m")


def _contents(*parts) -> str:
    """Short hash of what decides a table's columns and rows, to tell tables apart by name."""
    return hashlib.sha1(repr(parts).encode()).hexdigest()[:8]


def effect_col(lam: float) -> str:
    return f"effect_{tag(lam)}"


def resid_col(lam: float) -> str:
    return f"resid_{tag(lam)}"


def global_mean(train: DataFrame, label: str = "rating") -> float:
    """Mean training rating ``mu``."""
    return train.agg(F.avg(label)).first()[0]


def attach_effects(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    columns: Sequence[str],
    broadcast_bytes: int = BROADCAST_BYTES,
    by: Sequence[str] = (),
) -> tuple[DataFrame, bool]:
    """Left-joins effect ``columns`` of ``table`` onto ``rows`` on ``by`` and ``key``, NULL matching NULL in ``key``.

    Returns the joined rows and whether the table went out as a broadcast. ``table`` must
    be materialized, so counting it is cheap.
    """
    t = table.select(F.col(key).alias("__k"), *[F.col(c).alias(f"__{c}") for c in by], *columns)
    small = table.count() * _row_bytes(columns, by) <= broadcast_bytes
    if small:
        t = F.broadcast(t)
    same = [F.col(c) == F.col(f"__{c}") for c in by]
    joined = rows.join(t, [F.col(key).eqNullSafe(F.col("__k")), *same], "left").drop("__k", *[f"__{c}" for c in by])
    return joined, small


@dataclass
class EffectsModel:
    """A fitted additive model: ``mu`` and one wide effect table per stage.

    Stage table ``i`` has the key column, ``n`` (training rows with that key value) and one
    ``effect_<lambda>`` column per fitted penalty.
    """

    mu: float
    lambdas: list[float]
    stages: list[tuple[str, str]]
    tables: list[DataFrame] = field(default_factory=list)
    broadcast_bytes: int = BROADCAST_BYTES
    by: Sequence[str] = ()

    def effect_table(self, stage: int, lam: float) -> DataFrame:
        """``(key, n, effect)`` of 0-based ``stage`` at penalty ``lam``."""
        key = self.stages[stage][1]
        return self.tables[stage].select(key, "n", F.col(effect_col(lam)).alias("effect"))

    def stacked(self, lam: float) -> DataFrame:
        """All stages as ``(stage, key_name, key_value, n, effect)``, stage numbered from 1."""
        parts = [
            self.tables[i].select(
                F.lit(i + 1).alias("stage"),
                F.lit(key).alias("key_name"),
                F.col(key).cast("double").alias("key_value"),
                "n",
                F.col(effect_col(lam)).alias("effect"),
            )
            for i, (_, key) in enumerate(self.stages)
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def with_effects(
        self, rows: DataFrame, lambdas: Sequence[float], upto: int | None = None
    ) -> DataFrame:
        """``rows`` with columns ``e<stage>_<lambda>`` for the first ``upto`` stages.

        The largest tables come first, while the rows that a join may shuffle are still short.
        """
        upto = len(self.stages) if upto is None else upto
        out = rows
        for i in sorted(range(upto), key=lambda i: -self.tables[i].count()):
            key = self.stages[i][1]
            cols = [F.col(effect_col(lam)).alias(f"e{i}_{tag(lam)}") for lam in lambdas]
            t = self.tables[i].select(*self.by, key, *cols)
            out, _ = attach_effects(out, t, key, t.columns[len(self.by) + 1 :], self.broadcast_bytes, self.by)
        return out.select(*rows.columns, *[f"e{i}_{tag(lam)}" for i in range(upto) for lam in lambdas])

    def predict(
        self, rows: DataFrame, lam: float, upto: int | None = None, unseen: str = "null"
    ) -> DataFrame:
        """``rows`` plus ``pred = mu + effects`` of the first ``upto`` stages at ``lam``.

        A key value without a training group gives a NULL prediction; with
        ``unseen="zero"`` it contributes 0 instead.
        """
        upto = len(self.stages) if upto is None else upto
        joined = self.with_effects(rows, [lam], upto)
        return joined.withColumn("pred", self.prediction(lam, upto, unseen)).drop(
            *[f"e{i}_{tag(lam)}" for i in range(upto)]
        )

    def prediction(self, lam: float, upto: int, unseen: str = "null") -> Column:
        """Column expression over ``with_effects`` output: ``mu`` plus the first ``upto``."""
        total: Column = F.lit(self.mu)
        for i in range(upto):
            e = F.col(f"e{i}_{tag(lam)}")
            total = total + (F.coalesce(e, F.lit(0.0)) if unseen == "zero" else e)
        return total


def fit_effects(
    train: DataFrame,
    lambdas: Sequence[float] = (0.0,),
    stages: Sequence[tuple[str, str]] = STAGES,
    materialize: Materialize = checkpointed,
    label: str = "rating",
    broadcast_bytes: int = BROADCAST_BYTES,
    mu: float | None = None,
    by: Sequence[str] = (),
) -> EffectsModel:
    """Fits the sequential additive model for every penalty in ``lambdas`` at once.

    A stage only needs the count and the residual sum of the rows of each key, and taking an
    effect away lowers a row's residual by the same for all rows of the key. So once only
    calendar-like keys are left, the rows are added up by those keys and the last stages run on
    that small table, with the same result.

    Rows that differ in the columns ``by`` get models of their own, all fitted in the same passes.
    They share ``mu``; take away the models' own means beforehand.

    ``materialize(name, df)`` writes and re-reads a table. A name stands for one content: besides
    the stage it has a hash of the label, the penalties, the keys fitted so far and, for
    residuals, the keys still to come. So fits of any length over the same rows can share their
    tables, in any order; the caller keeps those of other rows apart.
    """
    lambdas = [float(x) for x in lambdas]
    mu = global_mean(train, label) if mu is None else mu
    keys = [k for _, k in stages]
    resids = [resid_col(lam) for lam in lambdas]
    rows = train.select(*by, *dict.fromkeys(keys), (F.col(label) - F.lit(mu)).alias("__left"))
    state = rows.select(*by, *dict.fromkeys(keys), F.lit(1).cast("bigint").alias("n"), *[F.col("__left").alias(r) for r in resids])
    added_up = False
    model = EffectsModel(mu, lambdas, list(stages), [], broadcast_bytes, by)
    for i, (name, key) in enumerate(stages):
        rest = [k for k in keys[i + 1 :] if k != key]
        dealt = i == 1 and key not in FEW_VALUED and _row_bytes(lambdas, by) * rows.agg(F.approx_count_distinct(key)).first()[0] > broadcast_bytes
        if dealt:
            state = _after_first(rows, model, [key, *rest])
        sums = state.groupBy(*by, key).agg(F.sum("n").alias("n"), *[F.sum(r).alias(r) for r in resids])
        table = sums.select(
            *by, key, "n", *[(F.col(resid_col(lam)) / (F.col("n") + F.lit(lam))).alias(effect_col(lam)) for lam in lambdas]
        )
        fitted = label, lambdas, *by, keys[: i + 1]
        table = materialize(f"effects_{name}_{_contents(*fitted)}", table)
        model.tables.append(table)
        if not rest:
            break
        if dealt:
            own, small = Window.partitionBy(*by, key), False
            joined = _after_first(rows, model, [key, *rest], ordered=True).select("*", *[(F.sum(resid_col(lam)).over(own) / (F.sum("n").over(own) + F.lit(lam))).alias(effect_col(lam)) for lam in lambdas])
        else:
            joined, small = attach_effects(state, table, key, [effect_col(lam) for lam in lambdas], broadcast_bytes, by)
        state = joined.select(
            *by,
            *dict.fromkeys(rest),
            "n",
            *[(F.col(resid_col(lam)) - F.col("n") * F.col(effect_col(lam))).alias(resid_col(lam)) for lam in lambdas],
        )
        residuals = f"residuals_{name}_{_contents(*fitted, rest)}"
        if not added_up and FEW_VALUED.issuperset(rest):
            state = state.groupBy(*by, *dict.fromkeys(rest)).agg(F.sum("n").alias("n"), *[F.sum(r).alias(r) for r in resids])
            state, added_up = materialize(residuals, state), True
        elif not small and i:
            state = materialize(residuals, state)
    return model


def _row_bytes(columns: Sequence, by: Sequence[str]) -> int:
    return 16 + 8 * (len(columns) + len(by))


def _after_first(rows: DataFrame, model: EffectsModel, rest: Sequence[str], ordered: bool = False) -> DataFrame:
    """``rows`` dealt by the key ``rest[0]``, with their residuals after the first stage.

    Before that stage the residuals of all penalties are equal. So a key's effects follow from its
    count and its effect at one penalty, and the rows carry only these two. With ``ordered`` a task
    also sorts its rows by ``by`` and the key while they are that short, so a window over these
    columns needs no sort of rows with a residual for each penalty.
    """
    key, table, first = model.stages[0][1], model.tables[0], model.lambdas[0]
    table = table.select(*model.by, key, F.col("n").alias("__n"), F.col(effect_col(first)).alias("__effect"))
    rows = rows.select(*model.by, *dict.fromkeys([key, *rest]), "__left")
    small = table.count() * _row_bytes(("__n", "__effect"), model.by) <= model.broadcast_bytes
    if small:
        rows = rows.repartition(rest[0])
    rows, _ = attach_effects(rows, table, key, ["__n", "__effect"], model.broadcast_bytes, model.by)
    if not small:
        rows = rows.repartition(rest[0])
    if ordered:
        rows = rows.sortWithinPartitions(*model.by, rest[0])
    total = F.col("__effect") * (F.col("__n") + F.lit(first))
    left = [(F.col("__left") - total / (F.col("__n") + F.lit(lam))).alias(resid_col(lam)) for lam in model.lambdas]
    return rows.select(*model.by, *dict.fromkeys(rest), F.lit(1).cast("bigint").alias("n"), *left)
