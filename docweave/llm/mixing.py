"""Mixing sources to target weights by capped water-filling.

Each source gets its share of the total by weight. Where a share exceeds
`max_epochs` times the source's size, the source is clamped there and the
excess goes to the others in proportion to their weights, until none is above.
A source is then repeated: whole repetitions take every document, the
fractional one takes a seeded choice of documents.

The choice goes through the source's documents by size class, largest first,
in an order that depends on the seed and the id. What one class takes too
much or too little is carried to the next, so the words taken end within about
one small document of the target.

Sizes are word counts (null text: 0). A null source is a source of its own,
after all others. Rows with the same id are taken together.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docweave.llm.common import count_words, materialized
from docweave.operators.joins import broadcast_if_bounded

# Steps in which a size class of a source can be taken.
STEPS = 256


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0)) -> DataFrame:
    """`sources(source, ...)` plus a weight: the given ones in turn, by source name, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn(
        "weight", F.element_at(F.lit(list(weights)), (place % len(weights) + 1).cast("int"))
    )


def capped_targets(sources: DataFrame, max_epochs: float = 3.0) -> DataFrame:
    """`sources(source, source_size, weight)`, one row each, plus the target words.

    Sources fill up in the order of cap / weight. A source is clamped when its
    cap lies below its share of what the sources before it have left.
    """
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source"))
    everything = Window.partitionBy()
    before = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(everything)
    return (
        sources.withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
        .withColumn("clamped", F.col("cap") * weight_left <= F.col("weight") * (total - before))
        .withColumn("left", total - F.coalesce(F.sum(F.when(F.col("clamped"), F.col("cap"))).over(everything), F.lit(0.0)))
        .withColumn("open_weight", F.sum(F.when(~F.col("clamped"), F.col("weight"))).over(everything))
        .withColumn(
            "target",
            F.when(F.col("clamped"), F.col("cap")).otherwise(F.col("left") * F.col("weight") / F.col("open_weight")),
        )
        .select("source", "source_size", "weight", "target")
    )


def _steps_taken(part: pd.DataFrame) -> pd.DataFrame:
    """For one source: how many of its steps each size class gives to the fractional repetition."""
    wanted, rows = float(part["extra"].iloc[0]) / max(1, int(part["source_size"].iloc[0])), []
    carried = 0.0
    for size_class, steps in part.sort_values(["size_class", "step"], ascending=[False, True]).groupby(
        "size_class", sort=False
    ):
        taken = np.r_[0, np.cumsum(steps["words"].to_numpy(np.float64))]
        goal = wanted * taken[-1] + carried
        best = int(np.argmin(np.abs(taken - goal)))
        carried = goal - taken[best]
        rows.append((int(size_class), int(steps["step"].iloc[best - 1]) + 1 if best else 0))
    return pd.DataFrame(rows, columns=["size_class", "steps"]).assign(
        source=part["source"].iloc[0], **{c: part[c].iloc[0] for c in ("source_size", "target", "whole")}
    )


def mixing_plan(sized: DataFrame, weighted, max_epochs: float = 3.0) -> DataFrame:
    """By source and size class: the target, whole repetitions and steps of the fractional one.

    `sized` has source, size, size_class and step; `weighted` adds a weight to a
    table of sources. At most `STEPS` rows per size class of a source meet.
    """
    steps = materialized(sized.groupBy("source", "size_class", "step").agg(F.sum("size").alias("words")))
    sources = steps.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = capped_targets(weighted(sources), max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = targets.withColumn("whole", F.floor(epochs + 1e-9)).withColumn(
        "extra", F.greatest(F.lit(0.0), F.col("target") - F.col("whole") * F.col("source_size"))
    )
    named = targets.withColumnRenamed("source", "name")
    return materialized(
        steps.join(named, steps["source"].eqNullSafe(named["name"]))
        .drop("name")
        .groupBy("source")
        .applyInPandas(
            _steps_taken,
            f"size_class int, steps int, source {dict(steps.dtypes)['source']}, source_size long, target double, whole long",
        )
    )


def _place(ident: Column, size: Column, seed: int) -> tuple[Column, Column]:
    size_class = F.floor(F.log2(F.greatest(size, F.lit(1)))).cast("int")
    return size_class, F.pmod(F.xxhash64(F.lit(seed), ident), F.lit(STEPS)).cast("int")


def mix(docs: DataFrame, weighted=cyclic_weights, max_epochs: float = 3.0, seed: int = 7,
        id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """One row per row of `docs`: doc_id, size, source_size, target, copies, taken (words, repeats counted)."""
    sized = docs.select(
        docs[id_col].alias("doc_id"), docs[source_col].alias("source"), count_words(docs[text_col]).alias("size")
    )
    size_class, step = _place(F.col("doc_id"), F.col("size"), seed)
    sized = materialized(sized.withColumn("size_class", size_class).withColumn("step", step))
    return _with_copies(sized, mixing_plan(sized, weighted, max_epochs)).select(
        "doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")
    )


def _with_copies(sized: DataFrame, plan: DataFrame) -> DataFrame:
    plan = broadcast_if_bounded(plan.select(F.col("source").alias("plan_source"), F.col("size_class").alias("plan_class"),
                                            "source_size", "target", "whole", "steps"), plan.count())
    same = sized["source"].eqNullSafe(plan["plan_source"]) & (sized["size_class"] == plan["plan_class"])
    return sized.join(plan, same).withColumn(
        "copies", F.col("whole") + F.when(F.col("step") < F.col("steps"), 1).otherwise(0)
    )


def mixed_rows(docs: DataFrame, weighted=cyclic_weights, max_epochs: float = 3.0, seed: int = 7,
               id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The rows of `docs`, whole, each as often as the mix takes it."""
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"))
    row = F.col("row")
    size_class, step = _place(row[id_col], F.col("size"), seed)
    sized = (
        rows.withColumn("source", row[source_col]).withColumn("size", count_words(row[text_col]))
        .withColumn("size_class", size_class).withColumn("step", step)
    )
    plan = mixing_plan(sized.drop("row"), weighted, max_epochs)
    copies = _with_copies(sized, plan).where("copies > 0")
    return copies.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")
