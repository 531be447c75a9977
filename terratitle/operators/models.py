"""Learned estimates for open title orders: days to receipt and actual cost.

The models are grouped robust statistics fitted with Spark aggregations: a
prediction is the training median (or mean) of the finest feature group that
has enough rows, falling back level by level to the global value.  Candidate
groupings are compared by cross-validated mean absolute error on the
training rows only; the holdout rows never take part in fitting or selection.
Fitting is one grouped aggregation per level, so it scales with the orders.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terratitle.functions.text import clean_county, norm

FOLDS = 4
# A candidate replaces the baseline only if it cuts cross-validated error by this share.
MIN_GAIN = 0.02


@dataclass(frozen=True)
class GroupedModel:
    """Finest-first feature groupings and the statistic fitted per group."""

    name: str
    levels: tuple[tuple[str, ...], ...]
    stat: str = "median"
    min_rows: int = 5


def _stat(label: str, stat: str) -> F.Column:
    if stat == "median":
        return F.median(label).cast("double")
    if stat == "mean":
        return F.avg(label).cast("double")
    raise ValueError(f"unknown statistic {stat!r}")


def fit(model: GroupedModel, train: DataFrame, label: str) -> tuple[list[DataFrame], float | None]:
    """One table of (group keys, prediction) per level, and the global value."""
    tables = []
    for i, keys in enumerate(model.levels):
        tables.append(
            train.groupBy(*keys)
            .agg(_stat(label, model.stat).alias(f"_p{i}"), F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") >= model.min_rows)
            .drop("_n")
        )
    overall = train.agg(_stat(label, model.stat)).first()[0]
    return tables, overall


def predict(model: GroupedModel, fitted: tuple[list[DataFrame], float | None], rows: DataFrame) -> DataFrame:
    """``rows`` with ``prediction``: the finest level with a fitted group, else the global value."""
    tables, overall = fitted
    out = rows
    for i, (keys, table) in enumerate(zip(model.levels, tables)):
        renamed = table.withColumnsRenamed({k: f"_k{i}_{k}" for k in keys})
        cond = [out[k].eqNullSafe(renamed[f"_k{i}_{k}"]) for k in keys]
        out = out.join(renamed, cond, "left").drop(*[f"_k{i}_{k}" for k in keys])
    preds = [F.col(f"_p{i}") for i in range(len(model.levels))] + [F.lit(overall).cast("double")]
    return out.withColumn("prediction", F.coalesce(*preds)).drop(*[f"_p{i}" for i in range(len(model.levels))])


def mae(scored: DataFrame, label: str) -> float:
    value = scored.agg(F.avg(F.abs(F.col("prediction") - F.col(label)))).first()[0]
    return float("inf") if value is None else float(value)


def cross_validated_mae(model: GroupedModel, train: DataFrame, label: str, id_col: str) -> float:
    """Mean absolute error over ``FOLDS`` folds of the training rows (hash of the id)."""
    folded = train.withColumn("_fold", F.pmod(F.xxhash64(id_col), F.lit(FOLDS)))
    scored = None
    for f in range(FOLDS):
        part = predict(model, fit(model, folded.where(F.col("_fold") != f), label), folded.where(F.col("_fold") == f))
        scored = part if scored is None else scored.unionByName(part)
    return mae(scored, label)


def select_model(candidates: Sequence[GroupedModel], baseline: GroupedModel, train: DataFrame,
                 label: str, id_col: str) -> GroupedModel:
    """The candidate with the lowest cross-validated error, if it beats the baseline clearly.

    Differences within ``MIN_GAIN`` are noise at the data sizes seen, so the
    baseline is kept unless a candidate is clearly better.
    """
    base_err = cross_validated_mae(baseline, train, label, id_col)
    best, best_err = baseline, base_err * (1 - MIN_GAIN)
    for m in candidates:
        err = cross_validated_mae(m, train, label, id_col)
        if err < best_err:
            best, best_err = m, err
    return best


# --- days from order to receipt -------------------------------------------------

TURNAROUND_BASELINE = GroupedModel("certifier median", (("certifier_text",),), "median", 1)
TURNAROUND_CANDIDATES = (
    GroupedModel("certifier and type median", (("certifier", "order_type"), ("certifier",)), "median"),
    GroupedModel("type median", (("order_type",),), "median"),
    GroupedModel("county and type median", (("county", "order_type"), ("order_type",)), "median"),
    GroupedModel("global median", (), "median"),
)


def turnaround_features(title_orders: DataFrame) -> DataFrame:
    return title_orders.select(
        "order_id",
        "date_ordered",
        "date_received",
        F.col("certifier").alias("certifier_text"),
        norm("certifier").alias("certifier"),
        norm("order_type").alias("order_type"),
        clean_county("county").alias("county"),
    )


def holdout_split(df: DataFrame, id_col: str = "order_id") -> tuple[DataFrame, DataFrame]:
    """(train, holdout): the holdout is every order whose id is a multiple of five."""
    hold = F.col(id_col) % 5 == 0
    return df.where(~hold), df.where(hold)


def turnaround_labelled(title_orders: DataFrame) -> DataFrame:
    rows = turnaround_features(title_orders).where(
        F.col("date_ordered").isNotNull() & (F.col("date_received") >= F.col("date_ordered"))
    )
    return rows.withColumn("days", F.datediff("date_received", "date_ordered").cast("double"))


def title_turnaround_model(title_orders: DataFrame) -> tuple[GroupedModel, DataFrame]:
    """Fit on the training orders and predict receipt for every open order."""
    train, _ = holdout_split(turnaround_labelled(title_orders))
    model = select_model(TURNAROUND_CANDIDATES, TURNAROUND_BASELINE, train, "days", "order_id")
    tables = fit(model, train, "days")
    open_orders = turnaround_features(title_orders).where(
        F.col("date_ordered").isNotNull() & F.col("date_received").isNull()
    )
    scored = predict(model, tables, open_orders)
    days = F.greatest(F.col("prediction"), F.lit(0.0))
    return model, scored.select(
        "order_id",
        days.alias("predicted_days"),
        F.date_add("date_ordered", F.round(days).cast("int")).alias("predicted_received"),
    )


# --- actual cost -----------------------------------------------------------------

COST_BASELINE = GroupedModel("county and type mean", (("county", "order_type"),), "mean", 1)
COST_CANDIDATES = (
    GroupedModel("county and type median", (("county", "order_type"), ("order_type",)), "median"),
    GroupedModel("type median", (("order_type",),), "median"),
    GroupedModel("county median", (("county",),), "median"),
    GroupedModel("global median", (), "median"),
)


def cost_features(title_orders: DataFrame) -> DataFrame:
    return title_orders.select(
        "order_id",
        F.col("title_cost").cast("double").alias("title_cost"),
        norm("order_type").alias("order_type"),
        clean_county("county").alias("county"),
        norm("certifier").alias("certifier"),
    )


def title_cost_model(title_orders: DataFrame) -> tuple[GroupedModel, DataFrame]:
    """Fit on the training orders and estimate cost for every order not yet costed."""
    rows = cost_features(title_orders)
    train, _ = holdout_split(rows.where(F.col("title_cost").isNotNull()))
    model = select_model(COST_CANDIDATES, COST_BASELINE, train, "title_cost", "order_id")
    scored = predict(model, fit(model, train, "title_cost"), rows.where(F.col("title_cost").isNull()))
    return model, scored.select("order_id", F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted_cost"))


def holdout_mae(model: GroupedModel, labelled: DataFrame, label: str) -> float:
    """Error of ``model`` fitted on the training rows, measured on the holdout rows."""
    train, hold = holdout_split(labelled)
    return mae(predict(model, fit(model, train, label), hold), label)
