"""Per-group ranking and classification metrics for a ``score`` against a 0/1 ``label``.

An optional ``copies`` column holds the number of identical rows each row represents. Exact metrics
first aggregate to one row per distinct score, and no group has to fit in a single task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    desc,
    explode,
    expr,
    lit,
    max_by,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from secondsale.operators.ordered import assign_ntiles, with_running_totals

# Maps each confusion matrix cell to its (label, prediction).
CONFUSION_COUNTS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}

N_QUANTILES = 1_000
SKETCH_ACCURACY = 10_000
MAX_SKETCHED_COPIES = 100_000


def _count_where(df: DataFrame, condition: Column) -> Column:
    copies = col("copies") if "copies" in df.columns else lit(1)
    return F.sum(when(condition, copies).otherwise(0))


def _label_counts(df: DataFrame) -> list[Column]:
    return [
        _count_where(df, col("label") == label).alias(name)
        for name, label in (("n_pos", 1), ("n_neg", 0))
    ]


def unpivot_scores(
    df: DataFrame, id_cols: Sequence[str], models: Mapping[str, str]
) -> DataFrame:
    """Unpivot per-model score columns into one row per ``model`` with its ``score``."""
    return df.unpivot(
        list(id_cols),
        [col(column).alias(model) for model, column in models.items()],
        "model",
        "score",
    )


def compute_score_histogram(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ``n_pos`` and ``n_neg`` for each distinct score in each group."""
    return df.groupBy(*group_cols, "score").agg(*_label_counts(df))


def compute_operating_points(
    histogram: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Use each score as a threshold, in descending order, and count the rows at or above it.

    Adds ``point_no``, ``tp``, ``fp``, ``total_n_pos`` and ``total_n_neg`` to the histogram.
    """
    with_sort_key = histogram.withColumns({"descent": -col("score"), "points": lit(1)})
    totals = with_running_totals(
        with_sort_key, group_cols, ["descent"], ["points", "n_pos", "n_neg"]
    )
    return totals.withColumnsRenamed(
        {"running_points": "point_no", "running_n_pos": "tp", "running_n_neg": "fp"}
    )


def area_under_curve() -> Column:
    """Aggregate operating points into AUC: the probability that a positive outranks a negative, ties counting half."""
    u_statistic = F.sum(col("n_neg") * (col("tp") - col("n_pos") / 2))
    return try_divide(u_statistic, F.sum("n_pos").cast("double") * F.sum("n_neg"))


def auc(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ``n_pos``, ``n_neg`` and the exact ``auc`` per group. AUC is null if either class is absent."""
    points = compute_operating_points(
        compute_score_histogram(df, group_cols), group_cols
    )
    return points.groupBy(*group_cols).agg(
        F.sum("n_pos").alias("n_pos"),
        F.sum("n_neg").alias("n_neg"),
        area_under_curve().alias("auc"),
    )


def approximate_auc(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Estimate the AUC from per-class quantile sketches, in a single pass and without sorting the input.

    Each class is represented by ``N_QUANTILES`` evenly spaced quantiles, which bounds the error by
    1 / N_QUANTILES + 2 / SKETCH_ACCURACY, about 0.0012, regardless of score distribution or ties.

    Sketches do not support weights, so rows are exploded by ``copies`` within their partition. Rows
    exceeding ``MAX_SKETCHED_COPIES`` are aggregated separately as weighted points instead.
    """
    copies = col("copies") if "copies" in df.columns else lit(1)
    is_heavy_hitter = copies > MAX_SKETCHED_COPIES
    weights = when(is_heavy_hitter, array(copies)).otherwise(
        array_repeat(lit(1), copies.cast("int"))
    )
    probs = expr(
        f"array({', '.join(f'{(i + 0.5) / N_QUANTILES}D' for i in range(N_QUANTILES))})"
    )
    points = (
        df.withColumn("weight", explode(weights))
        .groupBy(
            *group_cols,
            "label",
            when(is_heavy_hitter, col("score")).alias("heavy_score"),
        )
        .agg(
            F.sum("weight").alias("n_rows"),
            percentile_approx("score", probs, SKETCH_ACCURACY).alias("quantiles"),
        )
        .select(
            *group_cols,
            "label",
            (col("n_rows") / N_QUANTILES).alias("copies"),
            explode("quantiles").alias("score"),
        )
    )
    return (
        compute_score_histogram(points, group_cols)
        .withColumn(
            "tp",
            F.sum("n_pos").over(Window.partitionBy(*group_cols).orderBy(desc("score"))),
        )
        .groupBy(*group_cols)
        .agg(
            *[
                F.round(F.sum(name)).cast("long").alias(name)
                for name in ("n_pos", "n_neg")
            ],
            F.round(area_under_curve(), 9).alias("approx_auc"),
        )
    )


def compute_roc_curve(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the origin as point 0, then one ROC point per distinct score. The rate for an absent class is null."""
    points = compute_operating_points(
        compute_score_histogram(df, group_cols), group_cols
    )
    # The first point is emitted twice, once scaled by 0 to produce the origin.
    scales = when(col("point_no") == 1, lit([0, 1])).otherwise(lit([1]))
    scale = col("scale")
    return points.withColumn("scale", explode(scales)).select(
        *group_cols,
        (scale * col("point_no")).alias("point_no"),
        when(scale == 1, col("score")).alias("threshold"),
        try_divide(scale * col("fp"), "total_n_neg").alias("fpr"),
        try_divide(scale * col("tp"), "total_n_pos").alias("tpr"),
    )


def sweep_thresholds(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute precision, recall and F1 per distinct score. ``is_best`` flags the highest threshold with the best F1."""
    tp, fp = col("tp"), col("fp")
    fn = col("total_n_pos") - tp
    sweep = compute_operating_points(
        compute_score_histogram(df, group_cols), group_cols
    ).select(
        *group_cols,
        "point_no",
        col("score").alias("threshold"),
        "tp",
        "fp",
        fn.alias("fn"),
        (tp / (tp + fp)).alias("precision"),
        try_divide(tp, "total_n_pos").alias("recall"),
        (2 * tp / (2 * tp + fp + fn)).alias("f1"),
    )
    best_points = sweep.groupBy(*group_cols).agg(
        max_by("point_no", struct("f1", "threshold")).alias("point_no"),
        lit(True).alias("is_best"),
    )
    return sweep.join(best_points, [*group_cols, "point_no"], "left").fillna(
        {"is_best": False}
    )


def compute_lift_deciles(
    df: DataFrame, group_cols: Sequence[str], tie_breakers: Sequence[str]
) -> DataFrame:
    """Split rows into deciles by descending score and compute each decile's lift and cumulative gain."""
    counts = df.groupBy(*group_cols, "score", *tie_breakers, "label").agg(
        _count_where(df, lit(True)).alias("copies")
    )
    bucketed = assign_ntiles(
        counts.withColumn("descent", -col("score")),
        group_cols,
        ["descent", *tie_breakers, "label"],
        10,
    )
    copies = col("copies")
    deciles = bucketed.groupBy(*group_cols, (col("block") + 1).alias("decile")).agg(
        F.sum(copies).alias("n_rows"),
        F.sum(copies * col("label")).alias("n_pos"),
        (F.sum(copies * col("score")) / F.sum(copies)).alias("mean_score"),
    )
    window = Window.partitionBy(*group_cols)
    total_pos = F.sum("n_pos").over(window)
    total_rows = F.sum("n_rows").over(window)
    return deciles.withColumns(
        {
            "lift": try_divide(col("n_pos") / col("n_rows"), total_pos / total_rows),
            "captured": try_divide(
                F.sum("n_pos").over(window.orderBy("decile")), total_pos
            ),
        }
    )


def compute_confusion_counts(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute per-group confusion matrix counts for the ``predicted`` column."""
    return df.groupBy(*group_cols).agg(
        *[
            _count_where(
                df, (col("label") == label) & (col("predicted") == predicted)
            ).alias(name)
            for name, (label, predicted) in CONFUSION_COUNTS.items()
        ]
    )
