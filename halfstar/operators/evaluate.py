"""Model evaluation: RMSE with a coverage guard, leaderboard and step-over-step gains."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rmse_columns(df: DataFrame, preds: Sequence[str], label: str = "rating") -> DataFrame:
    """One aggregation scoring many prediction columns of the same rows.

    Returns one row per prediction column: ``(pred_col, rmse, n, n_scored)`` where ``n``
    counts rows to score, ``n_scored`` rows with a prediction, and ``rmse`` is NULL unless
    every row was scored.
    """
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, p in enumerate(preds):
        aggs += [
            F.sum(F.pow(F.col(label) - F.col(p), 2)).alias(f"ss{i}"),
            F.count(p).alias(f"c{i}"),
        ]
    totals = df.agg(*aggs)
    scored = [
        F.struct(
            F.lit(p).alias("pred_col"),
            F.when((F.col(f"c{i}") == F.col("n")) & (F.col("n") > 0), F.sqrt(F.col(f"ss{i}") / F.col(f"c{i}"))).alias("rmse"),
            F.col("n").cast("bigint").alias("n"),
            F.col(f"c{i}").cast("bigint").alias("n_scored"),
        )
        for i, p in enumerate(preds)
    ]
    return totals.select(F.inline(F.array(*scored)))


def rmse(df: DataFrame, pred: str = "pred", label: str = "rating") -> DataFrame:
    """``(rmse, n, n_scored)`` of one prediction column."""
    return rmse_columns(df, [pred], label).drop("pred_col")


def leaderboard(scores: DataFrame) -> DataFrame:
    """Ranks ``(step, model, rmse)`` rows: rank 1 is the lowest rmse, ties to the lower step.

    The input has one row per model, so the global window is over a handful of rows.
    """
    order = Window.orderBy(F.col("rmse").asc_nulls_last(), F.col("step"))
    return scores.select(
        F.col("step").cast("int").alias("step"),
        "model",
        "rmse",
        F.row_number().over(order).cast("int").alias("rank"),
        F.round("rmse", 5).alias("rmse_5"),
    )


def improvement(scores: DataFrame) -> DataFrame:
    """``100 * (previous - current) / previous`` RMSE, previous being ``step - 1``."""
    prev = scores.select(
        (F.col("step") + 1).alias("step"), F.col("rmse").alias("prev_rmse")
    )
    return (
        scores.join(prev, "step", "left")
        .select(
            F.col("step").cast("int").alias("step"),
            "model",
            "rmse",
            (F.lit(100.0) * F.try_divide(F.col("prev_rmse") - F.col("rmse"), F.col("prev_rmse"))).alias(
                "improvement_pct"
            ),
        )
    )
