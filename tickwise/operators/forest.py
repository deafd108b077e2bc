"""Per-ticker two-output random forests as Spark jobs, and scoring with stored forests.

Fitting: the training rows are grouped by ticker (and by a batch of tree
ids, so a ticker's 200 trees spread over several tasks) and each group is
grown by :mod:`tickwise.operators.cart` inside ``applyInArrow``. A group is
one ticker's labelled history, bounded by its lookback, never by the size of
the whole table. Rows are sorted by date inside the group and every tree is
seeded from (seed, ticker, tree_id), so the result does not depend on how
Spark partitioned the input.

Scoring stays in the JVM: a ticker's trees are gathered into one array per
model, joined to the rows on ticker, and walked with higher-order functions
(``transform`` / ``aggregate``), so rows are never exploded per tree.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.functions.columns import utc_date
from tickwise.operators import cart
from tickwise.schemas import FEATURES, NODES

FIT_OUTPUT = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("tree_id", T.IntegerType()),
    T.StructField("nodes", NODES),
])


def fit_forests(train_rows: DataFrame, trees: int = 200, max_depth: int = 12, min_leaf: int = 3,
                seed: int = 42, trees_per_task: int = 50, tasks: int | None = None) -> DataFrame:
    """ticker, tree_id, nodes: one forest per ticker of ``train_rows``.

    ``train_rows`` holds ticker, trade_date, the 19 features, target_1d and
    target_5d. Each tree grows on a bootstrap sample (kept as row weights),
    considers all 19 inputs at every split and minimises squared error over
    both targets; ``min_leaf`` counts distinct rows.
    """
    # Ship the tree grower with the task, so executors need no installed copy of this package.
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(cart)
    grow_trees, tree_seed, presort = cart.grow_trees, cart.tree_seed, cart.presort
    at_once, inputs, fields = TREES_AT_ONCE, FEATURES, NODE_FIELDS
    batches = max(1, -(-trees // trees_per_task))
    cols = ["ticker", "trade_date", *FEATURES, "target_1d", "target_5d"]
    rows = train_rows.select(*[F.col(c).cast("double") if c in FEATURES else F.col(c) for c in cols])
    rows = rows.withColumn("tree_batch", F.explode(F.sequence(F.lit(0), F.lit(batches - 1))))
    # A fixed partition count: the fit input is small in bytes but heavy in CPU, and a
    # count-based repartition is not coalesced by AQE, so the groups spread over all cores.
    tasks = tasks or max(8, 4 * train_rows.sparkSession.sparkContext.defaultParallelism)
    rows = rows.repartition(tasks, "ticker", "tree_batch")

    def fit_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("trade_date")
        ticker, batch = group["ticker"][0].as_py(), group["tree_batch"][0].as_py()
        X = np.stack([group[c].to_numpy() for c in inputs], axis=1)
        Y = np.stack([group[c].to_numpy() for c in ("target_1d", "target_5d")], axis=1)
        ids = np.arange(batch * trees_per_task, min(trees, (batch + 1) * trees_per_task))
        sorted_rows = presort(X)
        grown = []
        for some in np.split(ids, range(at_once, len(ids), at_once)):
            rngs = [np.random.default_rng(tree_seed(seed, str(ticker), int(i))) for i in some]
            grown += grow_trees(X, Y, rngs, max_depth, min_leaf, sorted_rows=sorted_rows)
        nodes = {k: np.concatenate([t[k] for t in grown]) for k in fields}
        columns = [pa.array(nodes[k].astype(np.int32)) if nodes[k].dtype.kind == "i"
                   else pa.array(nodes[k], mask=nodes["feature"] < 0 if k == "threshold" else None) for k in fields]
        ends = np.cumsum([0] + [len(t["feature"]) for t in grown]).astype(np.int32)
        return pa.table({
            "ticker": pa.array([ticker] * len(ids), pa.string()), "tree_id": pa.array(ids.astype(np.int32)),
            "nodes": pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(columns, list(fields)))})

    return rows.groupBy("ticker", "tree_batch").applyInArrow(fit_group, FIT_OUTPUT)


NODE_FIELDS = ("feature", "threshold", "left", "right", "value_1d", "value_5d")
#: Trees that grow together: enough to make the most of NumPy, few enough for the processor's cache.
TREES_AT_ONCE = 25


def score_by_ticker(rows: DataFrame, trees: DataFrame) -> DataFrame:
    """``rows`` with the forest's mean predictions, scoring each ticker's rows with its trees in one task.

    For large fitted forests (hundreds of deep trees): rows and trees are
    co-grouped by ticker, so a forest is shipped once per ticker instead of
    once per row, and trees are walked with NumPy over all rows at once.
    Rows of tickers without trees are dropped.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(cart)
    predict_all, inputs, fields = cart.predict_all, FEATURES, NODE_FIELDS
    out_schema = T.StructType(rows.schema.fields + [
        T.StructField("pred_return_1d", T.DoubleType()), T.StructField("pred_return_5d", T.DoubleType())])

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        if not right.num_rows:
            left = left.slice(0, 0)
        total = np.zeros((left.num_rows, 2))
        if left.num_rows:
            X = np.stack([left[c].cast(pa.float64()).to_numpy() for c in inputs], axis=1)
            trees = right.sort_by("tree_id")["nodes"].combine_chunks()
            size = trees.value_lengths().to_numpy()
            roots = np.cumsum(size) - size
            flat = trees.flatten()
            nodes = {k: flat.field(k).to_numpy(zero_copy_only=False) for k in fields}
            for k in ("left", "right"):
                nodes[k] = nodes[k] + np.repeat(roots, size)
            total = predict_all(nodes, roots, X) / len(roots)
        return left.append_column("pred_return_1d", pa.array(total[:, 0])).append_column("pred_return_5d", pa.array(total[:, 1]))

    return rows.groupBy("ticker").cogroup(trees.select("ticker", "tree_id", "nodes").groupBy("ticker")) \
        .applyInArrow(score, out_schema)


def latest_models(models: DataFrame) -> DataFrame:
    """ticker, model_id, tree_id, trained_at, nodes of each ticker's newest model.

    Newest is the greatest trained_at, ties to the larger model_id. The
    choice is made on a model-level aggregate, then tree rows are
    semi-joined to the chosen ids.
    """
    per_model = models.groupBy("ticker", "model_id").agg(F.max("trained_at").alias("trained_at"))
    chosen = per_model.groupBy("ticker").agg(
        F.max_by("model_id", F.struct("trained_at", "model_id")).alias("model_id")
    )
    trees = models.dropDuplicates(["model_id", "tree_id"])
    return trees.join(chosen.select("model_id"), "model_id", "left_semi").select(
        "ticker", "model_id", "tree_id", "trained_at", "nodes"
    )


def forest_arrays(trees: DataFrame, keys: list | None = None) -> DataFrame:
    """One row per forest (by default per ticker and model_id present).

    ``trees`` is an array, ordered by tree_id, of struct(nodes, depth):
    each tree's depth is computed once here, on the model table, so scoring
    walks exactly that many steps per row.
    """
    keys = keys or [k for k in ("ticker", "model_id") if k in trees.columns]
    with_depth = trees.withColumn("depth", F.expr(tree_depth_sql()))
    return with_depth.groupBy(*keys).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("tree_id", "nodes", "depth"))),
                    lambda t: F.struct(t["nodes"].alias("nodes"), t["depth"].alias("depth"))).alias("trees")
    )


BROKEN = -1_000_000


def _walk_sql() -> str:
    """SQL for the leaf of tree ``t`` reached by the row's inputs ``x`` (0-based node links).

    Lookups use ``get`` (NULL when out of range) instead of subscripts, so a
    malformed tree (a link or input number out of range) walks to a missing
    node and yields NULL rather than failing the whole job.
    """
    steps = "greatest(1, t.depth)"
    node = "get(t.nodes, i)"
    step = (
        f"CAST(CASE WHEN i < 0 OR {node} IS NULL THEN {BROKEN} "
        f"WHEN {node}.feature < 0 THEN i "
        f"WHEN get(x, {node}.feature) IS NULL THEN {BROKEN} "
        f"WHEN get(x, {node}.feature) <= {node}.threshold THEN {node}.left ELSE {node}.right END AS INT)"
    )
    at = f"aggregate(sequence(1, {steps}), 0, (i, s) -> {step})"
    return f"transform(trees, t -> get(t.nodes, {at}))"


def score_rows(rows: DataFrame, forests: DataFrame, on: list | None = None) -> DataFrame:
    """Adds pred_return_1d and pred_return_5d: the mean over the forest's trees of each tree's leaf.

    ``forests`` is :func:`forest_arrays` output (ticker, trees, and
    optionally model_id); rows of tickers without a forest are dropped. Trees
    are walked to their leaves however deep they are; a broken one gives NULL.
    """
    x = F.array(*[F.col(c).cast("double") for c in FEATURES]).alias("x")
    joined = rows.join(forests, on or "ticker", "inner").withColumn("x", x)
    leaves = joined.withColumn("leaves", F.expr(_walk_sql()))
    n = F.size("leaves")
    def mean(field: str):
        # A walk that ended nowhere (a broken tree) yields NULL.
        def add(acc, leaf):
            return acc + F.when(leaf["feature"] < 0, leaf[field])

        return F.aggregate("leaves", F.lit(0.0), add) / n

    p1 = mean("value_1d")
    p5 = mean("value_5d")
    return leaves.withColumn("pred_return_1d", p1).withColumn("pred_return_5d", p5).drop("x", "leaves", "trees")


def tree_depth_sql() -> str:
    """Greatest number of edges from node 0 to a leaf, found level by level; children always follow their parent."""
    below = (
        "array_distinct(flatten(transform(filter(s.level, k -> get(nodes, k).feature >= 0), "
        "k -> filter(array(CAST(get(nodes, k).left AS INT), CAST(get(nodes, k).right AS INT)), c -> c > k))))"
    )
    return (
        "aggregate(sequence(1, greatest(size(nodes), 1)), named_struct('level', array(0), 'depth', -1), "
        f"(s, i) -> IF(size(s.level) = 0, s, named_struct('level', {below}, 'depth', s.depth + 1)), s -> s.depth)"
    )


def model_inventory(models: DataFrame) -> DataFrame:
    """Per ticker: stored models, and the newest model's trees, nodes, leaves, depth and inputs used."""
    counts = models.groupBy("ticker").agg(F.countDistinct("model_id").alias("models"))
    latest = latest_models(models).select(
        "ticker", "model_id", "trained_at",
        F.size("nodes").alias("n_nodes"),
        F.size(F.filter("nodes", lambda n: n["feature"] == -1)).alias("n_leaves"),
        F.expr(tree_depth_sql()).alias("depth"),
        F.transform(F.filter("nodes", lambda n: n["feature"] >= 0), lambda n: n["feature"]).alias("used"),
    )
    shape = latest.groupBy("ticker").agg(
        F.first("model_id").alias("latest_model_id"),
        F.first("trained_at").alias("latest_trained_at"),
        F.count(F.lit(1)).alias("trees"),
        F.sum("n_nodes").cast("long").alias("nodes"),
        F.sum("n_leaves").cast("long").alias("leaves"),
        F.max("depth").cast("int").alias("max_depth"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("used")))).alias("features_used"),
    )
    return counts.join(shape, "ticker", "left").select(
        "ticker", F.col("models").cast("long").alias("models"), "latest_model_id", "latest_trained_at",
        "trees", "nodes", "leaves", "max_depth", "features_used",
    )


def forecast_summary(scored: DataFrame) -> DataFrame:
    """One row per ticker from scored rows flagged ``latest`` and ``holdout``, in a single aggregate.

    Gives the latest row's date, close and predicted returns, and the mean
    absolute validation error per horizon over the holdout rows (NULL
    without holdout rows). One pass, so the scored rows are computed once.
    """
    extra = ["model_id"] if "model_id" in scored.columns else []
    latest = F.max_by(F.struct("trade_date", "close", "pred_return_1d", "pred_return_5d", *extra),
                      F.col("latest").cast("int"))
    err = {h: F.avg(F.when(F.col("holdout"), F.abs(F.col(f"target_{h}") - F.col(f"pred_return_{h}"))))
           for h in ("1d", "5d")}
    out = scored.groupBy("ticker").agg(
        latest.alias("l"), F.count_if(F.col("latest")).alias("_latest_rows"),
        F.count_if(F.col("holdout")).alias("holdout_rows"),
        err["1d"].alias("mae_1d"), err["5d"].alias("mae_5d"),
    ).filter(F.col("_latest_rows") > 0)
    return out.select(
        "ticker", *[F.col(f"l.{c}").alias(c) for c in extra],
        F.col("l.trade_date").alias("trade_date"), F.col("l.close").alias("close"),
        F.col("l.pred_return_1d").alias("pred_return_1d"), F.col("l.pred_return_5d").alias("pred_return_5d"),
        "holdout_rows", "mae_1d", "mae_5d",
    )


def with_error_units(summary: DataFrame) -> DataFrame:
    """Adds percent (return error x 100) and money (x current price) validation errors."""
    out = summary
    for h in ("1d", "5d"):
        out = out.withColumn(f"mae_{h}_pct", F.col(f"mae_{h}") * 100).withColumn(
            f"mae_{h}_usd", F.col(f"mae_{h}") * F.col("close"))
    return out


def model_staleness(models: DataFrame, bars: DataFrame, features: DataFrame) -> DataFrame:
    """Per ticker with a stored model: how far its newest model lags the data.

    trained_date is the UTC date of the newest model's training; last_bar_date
    the ticker's latest snapshot date; days_stale the calendar days between
    them (0 when the model is newer); new_feature_rows the complete feature
    rows dated after the training date, which the model never saw.
    """
    newest = latest_models(models).groupBy("ticker").agg(
        F.first("model_id").alias("model_id"), F.max(utc_date("trained_at")).alias("trained_date"))
    last_bar = bars.groupBy("ticker").agg(F.max("trade_date").alias("last_bar_date"))
    after = features.join(newest.select("ticker", "trained_date"), "ticker").groupBy("ticker").agg(
        F.count_if(F.col("trade_date") > F.col("trained_date")).alias("new_feature_rows"))
    out = newest.join(last_bar, "ticker", "left").join(after, "ticker", "left")
    return out.select(
        "ticker", "model_id", "trained_date", "last_bar_date",
        F.greatest(F.datediff("last_bar_date", "trained_date"), F.lit(0)).alias("days_stale"),
        F.coalesce("new_feature_rows", F.lit(0)).cast("long").alias("new_feature_rows"),
    )
