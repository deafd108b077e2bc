"""How much each input raised or lowered a forecast.

On a row's way from a tree's root to its leaf, every step changes the expected return from the node's value to that of
its child. The change is credited to the input that the node tests. All credits and the roots' mean value add up to the forecast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.operators.forest import latest_models, tree_depth_sql
from tickwise.schemas import FEATURES

#: Nodes that the row ``x`` passes in a tree, as positions.
_WAY = """aggregate(sequence(1, greatest(depth, 1)), array(0), (way, step) -> CASE
    WHEN get(nodes, element_at(way, -1)).feature >= 0 THEN concat(way, array(CAST(
        IF(get(x, get(nodes, element_at(way, -1)).feature) <= get(nodes, element_at(way, -1)).threshold,
           get(nodes, element_at(way, -1)).left, get(nodes, element_at(way, -1)).right) AS INT)))
    ELSE way END)"""
#: What each step adds, by the input that decides it.
_STEPS = """transform(slice(way, 2, size(way)), (child, k) -> struct(
    get(nodes, get(way, k)).feature AS input,
    get(nodes, child).value_1d - get(nodes, get(way, k)).value_1d AS credit_1d,
    get(nodes, child).value_5d - get(nodes, get(way, k)).value_5d AS credit_5d))"""


def explain_forecasts(latest: DataFrame, models: DataFrame) -> DataFrame:
    """One row per ticker and input: its value, its contributions to both predicted returns, and what all inputs start from.

    ``latest`` holds one feature row per ticker; each is explained with the ticker's newest model. A model that visits a node
    without a value explains nothing for that horizon: its columns are NULL.
    """
    rows = latest.select("ticker", F.array(*[F.col(c).cast("double") for c in FEATURES]).alias("x"))
    walked = (latest_models(models).withColumn("depth", F.expr(tree_depth_sql())).join(rows, "ticker")
              .withColumn("way", F.expr(_WAY)).withColumn("steps", F.expr(_STEPS)))
    known = {h: F.every(F.expr(f"forall(way, i -> get(nodes, i).value_{h} IS NOT NULL)")) for h in ("1d", "5d")}
    base = walked.groupBy("ticker").agg(
        F.count("*").alias("trees"), F.first("x").alias("x"),
        *[F.when(known[h], F.avg(F.get("nodes", F.lit(0))[f"value_{h}"])).alias(f"base_{h}") for h in known])
    credits = walked.select("ticker", F.inline("steps")).groupBy("ticker", "input").agg(
        *[F.sum(f"credit_{h}").alias(f"credit_{h}") for h in known])
    inputs = base.select("*", F.posexplode("x").alias("input", "feature_value"))
    part = lambda h: F.when(F.col(f"base_{h}").isNotNull(), F.coalesce(f"credit_{h}", F.lit(0.0)) / F.col("trees"))
    return inputs.join(credits, ["ticker", "input"], "left").select(
        "ticker", F.get(F.array(*map(F.lit, FEATURES)), F.col("input")).alias("feature"), "feature_value",
        part("1d").alias("contribution_1d"), "base_1d", part("5d").alias("contribution_5d"), "base_5d")
