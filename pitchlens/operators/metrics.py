"""Model evaluation on (label, score) columns, grouped by any keys.

Threshold metrics, losses and calibration bins are single grouped aggregates.
The ranking metrics (exact ROC area and average precision) need, for every
distinct score, the number of positives and negatives scored below it. A plain
running-sum window would put all distinct scores of a group into one task, so
the cumulative sums are computed in two levels: distinct scores are bucketed by
value into a fixed number of equal-width ranges per group, bucket totals give
each bucket's offset (a window over at most `buckets` rows per group), and the
running sum inside a bucket is a window partitioned by (group, bucket). Both
levels are bounded by constants, not by the data. The per-score counts feed
several branches, so they are checkpointed once (in the session's checkpoint
folder) and the scored rows upstream are computed a single time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchlens.sources.stages import checkpointed

DEFAULT_BUCKETS = 1 << 16


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def confusion_metrics(df: DataFrame, label: str, score: str, threshold: float = 0.5,
                      by=()) -> DataFrame:
    """TP, FP, TN, FN, accuracy, precision and recall; positive means score > threshold."""
    pred = _c(score) > F.lit(threshold)
    y = _c(label) == 1
    tp = F.count_if(pred & y)
    fp = F.count_if(pred & ~y)
    tn = F.count_if(~pred & ~y)
    fn = F.count_if(~pred & y)
    out = df.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"), tp.alias("tp"), fp.alias("fp"),
                              tn.alias("tn"), fn.alias("fn"))
    return out.withColumns({
        "accuracy": (F.col("tp") + F.col("tn")) / F.col("rows"),
        "precision": F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fp")),
        "recall": F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fn")),
    })


def score_counts(df: DataFrame, label: str, score: str, by=()) -> DataFrame:
    """Positives and negatives per group and distinct score."""
    y = _c(label) == 1
    return df.groupBy(*by, _c(score).alias("_score")).agg(
        F.count_if(y).alias("_pos"), F.count_if(~y).alias("_neg"))


def cumulative_below(counts: DataFrame, by, cols, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """For each distinct `_score`, the sums of `cols` over strictly lower scores of its group."""
    by = list(by)
    rng = counts.groupBy(*by).agg(F.min("_score").alias("_lo"), F.max("_score").alias("_hi"))
    width = F.col("_hi") - F.col("_lo")
    bucket = F.when(width <= 0, F.lit(0)).otherwise(
        F.least(F.floor((F.col("_score") - F.col("_lo")) / width * buckets), F.lit(buckets - 1)))
    # One row per group: broadcasting it is bounded by the number of groups.
    keyed = counts.join(F.broadcast(rng), by, "inner")
    keyed = keyed.withColumn("_bucket", bucket.cast("int")).drop("_lo", "_hi")
    totals = keyed.groupBy(*by, "_bucket").agg(*[F.sum(c).alias(f"_bt{c}") for c in cols])
    w_off = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*by, "_bucket", *[
        F.coalesce(F.sum(f"_bt{c}").over(w_off), F.lit(0)).alias(f"_off{c}") for c in cols])
    w_in = Window.partitionBy(*by, "_bucket").orderBy("_score").rowsBetween(
        Window.unboundedPreceding, -1)
    inner = keyed.select("*", *[F.coalesce(F.sum(c).over(w_in), F.lit(0)).alias(f"_in{c}") for c in cols])
    out = inner.join(offsets, [*by, "_bucket"], "inner")
    carried = [c for c in counts.columns if c not in by and c != "_score"]
    return out.select(*by, "_score", *carried,
                      *[(F.col(f"_off{c}") + F.col(f"_in{c}")).alias(f"{c}_below") for c in cols])


def _grouped(df: DataFrame, by):
    """Ungrouped metrics use one constant group, so every step is a keyed join."""
    if by:
        return df, list(by), []
    return df.withColumn("_all", F.lit(0)), ["_all"], ["_all"]


def roc_auc(df: DataFrame, label: str, score: str, by=(), buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Exact ROC area: P(random positive scores above random negative), ties count half."""
    df, by, extra = _grouped(df, by)
    counts = checkpointed(score_counts(df, label, score, by))
    cum = cumulative_below(counts, by, ["_neg"], buckets)
    part = F.col("_pos") * (F.col("_neg_below") + F.col("_neg") / 2.0)
    out = cum.groupBy(*by).agg(F.sum("_pos").alias("n_pos"), F.sum("_neg").alias("n_neg"),
                               F.sum(part).alias("_u"))
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                 F.col("_u") / (F.col("n_pos").cast("double") * F.col("n_neg")))
    return out.select(*by, F.col("n_pos").cast("long"), F.col("n_neg").cast("long"),
                      auc.alias("roc_auc")).drop(*extra)


def average_precision(df: DataFrame, label: str, score: str, by=(),
                      buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Sum over descending distinct thresholds of (recall gained) x precision at it."""
    df, by, extra = _grouped(df, by)
    counts = checkpointed(score_counts(df, label, score, by))
    cum = cumulative_below(counts, by, ["_pos", "_neg"], buckets)
    # Group totals: one row per group, joined back (broadcast-sized by construction).
    tots = counts.groupBy(*by).agg(F.sum("_pos").alias("_P"), F.sum("_neg").alias("_N"))
    cum = cum.join(F.broadcast(tots), by, "inner")
    tp_ge = F.col("_P") - F.col("_pos_below")
    fp_ge = F.col("_N") - F.col("_neg_below")
    term = F.when(F.col("_pos") > 0, F.col("_pos") / F.col("_P") * tp_ge / (tp_ge + fp_ge))
    out = cum.groupBy(*by).agg(F.max("_P").alias("n_pos"), F.sum(term).alias("_ap"))
    ap = F.when(F.col("n_pos") > 0, F.coalesce(F.col("_ap"), F.lit(0.0)))
    return out.select(*by, F.col("n_pos").cast("long"), ap.alias("average_precision")).drop(*extra)


def brier_expr(label: str, score: str) -> Column:
    d = _c(score) - _c(label)
    return F.avg(d * d)


def log_loss_expr(label: str, score: str, eps: float = 1e-15) -> Column:
    q = F.least(F.greatest(_c(score), F.lit(eps)), F.lit(1.0 - eps))
    y = _c(label).cast("double")
    return -F.avg(y * F.log(q) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - q))


def probability_loss(df: DataFrame, label: str, score: str, by=()) -> DataFrame:
    """Brier score and log loss of a clamped score."""
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"), brier_expr(label, score).alias("brier"),
                               log_loss_expr(label, score).alias("log_loss"))


def calibration_bin(score: Column, bins: int = 10) -> Column:
    """Number of inner edges strictly below the score: right-closed equal-width bins."""
    expr = F.lit(0)
    for i in range(1, bins):
        expr = expr + F.when(score > F.lit(i / bins), F.lit(1)).otherwise(F.lit(0))
    return expr.cast("int")


def calibration_curve(df: DataFrame, label: str, score: str, bins: int = 10, by=()) -> DataFrame:
    """Mean score and positive share per non-empty bin."""
    return df.groupBy(*by, calibration_bin(_c(score), bins).alias("bin")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(score).alias("mean_score"),
        F.avg(_c(label).cast("double")).alias("frac_positive"))
