"""How far the forecast inputs have moved, from daily summaries that can be merged for any period.

A summary is a KLL sketch: a few kilobytes that give any value's rank among a day's values. Sketches of days add up to those of
months and years, so comparing two periods never reads the features again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.schemas import FEATURES

#: Size of a sketch: its ranks are off by about 0.3% of the values.
SIZE = 1000
#: Quantiles by which two periods are compared.
POINTS = 500
LARGEST = 1.7976931348623157e308


def daily_summaries(features: DataFrame) -> DataFrame:
    """``trade_date``, ``feature``, ``n`` and ``sketch`` of that day's values over all tickers; NaN counts as the largest number."""
    values = {c: F.nanvl(F.col(c).cast("double"), F.lit(LARGEST)) for c in FEATURES}
    days = features.groupBy("trade_date").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(v, SIZE).alias(c) for c, v in values.items()])
    return days.select("trade_date", "n", F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("sketch")) for c in FEATURES])))


def monthly_drift(summaries: DataFrame, base_months: int = 12) -> DataFrame:
    """Each month's distribution of each feature against the months before it.

    Columns: ``feature``, ``month``, ``row_count``, ``base_count``, ``median``, ``base_median`` and ``drift``: the greatest
    difference between the shares of values up to any number, 0 for equal distributions and 1 for disjoint ones.
    Months without any rows in the ``base_months`` before them are left out.
    """
    def merged(rows: DataFrame, count: str, sketch: str) -> DataFrame:
        return rows.groupBy("feature", "month").agg(
            F.sum("n").alias(count), F.kll_merge_agg_double("sketch", SIZE).alias(sketch))

    months = merged(summaries.withColumn("month", F.trunc("trade_date", "month")), "row_count", "own")
    ahead = F.explode(F.sequence(F.lit(1), F.lit(base_months)))
    base = merged(months.select("feature", F.col("month").alias("m"), F.col("row_count").alias("n"), F.col("own").alias("sketch"),
                                ahead.alias("k")).withColumn("month", F.expr("add_months(m, k)")), "base_count", "base")
    # Evenly spread quantiles stand for all values: each holds the same share of its period.
    grid = F.array(*[F.lit((i + 0.5) / POINTS) for i in range(POINTS)])
    quantiles = lambda sketch, side: F.transform(F.kll_sketch_get_quantile_double(sketch, grid), lambda v: F.struct(
        v.alias("value"), F.lit(side / POINTS).alias("step")))
    both = months.join(base, ["feature", "month"])
    up_to = Window.partitionBy("feature", "month").orderBy("value")  # equal values count together
    apart = both.select("feature", "month", F.inline(F.concat(quantiles("own", 1), quantiles("base", -1)))).withColumn(
        "apart", F.abs(F.sum("step").over(up_to))).groupBy("feature", "month").agg(F.max("apart").alias("drift"))
    half = F.lit(0.5)
    return both.join(apart, ["feature", "month"]).select(
        "feature", "month", "row_count", "base_count", F.kll_sketch_get_quantile_double("own", half).alias("median"),
        F.kll_sketch_get_quantile_double("base", half).alias("base_median"), "drift")
