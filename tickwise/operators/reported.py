"""Company figures as they were known on each trading day.

A report has two times: the quarter it describes and the day it came out. On any
day the newest quarter published so far counts, in its latest version, so a
correction of an older quarter changes nothing once a newer one is out.

Bars and reports of a ticker are sorted by day together and swept once in
each direction: backwards to collect the splits that came after a report, and
forwards to carry the newest quarter along. Both sweeps use the one shuffle by ticker that
the bar snapshot needs anyway.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.columns import utc_date
from tickwise.sources.snapshot import BAR_VALUES


def _split(ratio: str) -> Column:
    """A usable split ratio, or 1."""
    s = F.col(ratio)
    return F.when((s > 0) & (s < F.lit(float("inf"))), s).otherwise(1.0)


def _per_share(value: Column) -> Column:
    """A per-share figure as a divisor: missing, NaN and 0 become 1."""
    return F.coalesce(F.nullif(F.nanvl(value, F.lit(None).cast("double")), F.lit(0.0)), F.lit(1.0))


def bars_as_reported(rows: DataFrame, reports: DataFrame) -> DataFrame:
    """The bar snapshot with ``trailing_eps``, ``revenue_per_share`` and ``revenue_growth`` as known on each day.

    ``rows`` are the landed rows of each ticker's kept download. Per-share figures are restated for all splits
    after their publication, as the prices are. Missing figures, and days before the first report, give 1, 1 and 0.
    """
    bars = rows.select("ticker", utc_date("bar_ts").alias("trade_date"), "bar_ts",
                       F.struct(*BAR_VALUES, _split("stock_splits").alias("split")).alias("bar"))
    report = F.struct("period_end", "published_at", "report_id", "trailing_eps", "revenue_per_share", "revenue_growth")
    published = reports.select("ticker", utc_date("published_at").alias("trade_date"), report.alias("report"))
    days = (bars.unionByName(published, allowMissingColumns=True).repartition("ticker")
            .groupBy("ticker", "trade_date").agg(F.max_by("bar", "bar_ts").alias("bar"), F.max("report").alias("report")))

    back = Window.partitionBy("ticker").orderBy(F.desc("trade_date")).rowsBetween(Window.unboundedPreceding, -1)
    later = F.coalesce(F.product(F.coalesce("bar.split", F.lit(1.0))).over(back), F.lit(1.0))
    restated = days.withColumn("later", later).withColumn("report", F.when(F.col("report").isNotNull(), F.struct(
        "report.period_end", "report.published_at", "report.report_id",
        (F.col("report.trailing_eps") / F.col("later")).alias("trailing_eps"),
        (F.col("report.revenue_per_share") / F.col("later")).alias("revenue_per_share"), "report.revenue_growth")))

    so_far = Window.partitionBy("ticker").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)
    known = restated.withColumn("known", F.max("report").over(so_far)).where("bar is not null")
    return known.select(
        "ticker", "trade_date", *[F.col(f"bar.{c}").alias(c) for c in BAR_VALUES],
        _per_share(F.col("known.trailing_eps")).alias("trailing_eps"),
        _per_share(F.col("known.revenue_per_share")).alias("revenue_per_share"),
        F.coalesce(F.nanvl("known.revenue_growth", F.lit(None).cast("double")), F.lit(0.0)).alias("revenue_growth"))
