"""Experiments that evaluate the ensemble's fixed configuration: features, SVM hyperparameters and tree depth."""

import itertools
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, desc_nulls_last, expr, lit, when

from secondsale.evaluation.metrics import (
    area_under_curve,
    auc,
    compute_operating_points,
    compute_score_histogram,
    unpivot_scores,
)
from secondsale.functions.scores import cross_entropy
from secondsale.functions.vectors import dot
from secondsale.learning.cross_validation import FoldModels, cross_validate
from secondsale.learning.deep_forest import grow_forests
from secondsale.learning.models import MllibModel, logistic_regression
from secondsale.learning.preprocessing import TrainingSet
from secondsale.learning.svm import KernelSvm
from secondsale.operators.ordered import top_k_per_group
from secondsale.schema import FEATURE_GROUPS
from secondsale.session import map_concurrently
from secondsale.sources.literal import literal_table
from secondsale.sources.scratch import materialize

COSTS = (1.0, 35.0)
GAMMAS = (0.001, 0.005, 0.05)
DEPTHS = (5, 10, 30)


def compute_forest_importances(training: TrainingSet, forests: FoldModels) -> DataFrame:
    """Return each selected feature's importance (mean decrease in impurity) and rank for every non-empty fold."""
    selector = training.preprocessor.selector
    rows = []
    for fold, model in forests.models.items():
        if training.count(fold):
            has_trees = isinstance(model, MllibModel)
            importances = (
                model.fitted.featureImportances.toArray().tolist()
                if has_trees
                else itertools.repeat(0.0)
            )
            rows += [
                (fold, *feature)
                for feature in zip(selector.slots, selector.kept, importances)
            ]
    df = literal_table(
        training.rows.sparkSession,
        rows,
        "fold int, slot int, feature string, importance double",
    )
    return top_k_per_group(
        df, ["fold"], [desc("importance"), "slot"], training.n_features
    )


def search_svm_settings(
    training: TrainingSet,
    costs: Sequence[float] = COSTS,
    gammas: Sequence[float] = GAMMAS,
    fold: int = 0,
) -> DataFrame:
    """Grid-search the SVM's cost and gamma, comparing AUC on the held-out ``fold``."""
    spark = training.rows.sparkSession
    grid = [
        (setting_id, f"svm{setting_id}", float(cost), float(gamma))
        for setting_id, (cost, gamma) in enumerate(
            itertools.product(sorted(costs), sorted(gammas)), start=1
        )
    ]
    learners = [KernelSvm(cost, gamma, name=name) for _, name, cost, gamma in grid]
    models = map_concurrently(
        spark, lambda learner: cross_validate(training, learner, [fold]), learners
    )

    held_out_df = training.rows.filter(col("fold") == fold)
    scored_df = reduce(lambda df, svm: svm.with_mean_score(df), models, held_out_df)
    metrics = auc(
        unpivot_scores(
            scored_df, ["label"], {svm.name: svm.score_column for svm in models}
        ),
        ["model"],
    )
    settings = literal_table(
        spark, grid, "setting int, model string, cost double, gamma double"
    )
    results = materialize(settings.join(metrics, "model", "left"))
    best_setting = results.orderBy(desc_nulls_last("auc"), "setting").first().setting
    return results.select(
        "setting",
        "cost",
        "gamma",
        lit(training.count() - training.count(fold)).cast("long").alias("n_train"),
        lit(training.count(fold)).cast("long").alias("n_valid"),
        "auc",
        (col("setting") == best_setting).alias("is_best"),
    )


def search_forest_depths(
    training: TrainingSet,
    depths: Sequence[int] = DEPTHS,
    min_leaf_rows: int = 1,
    fold: int = 0,
) -> DataFrame:
    """Train one forest per depth, holding out ``fold``, and compare size, training AUC and validation AUC.

    Deep trees scale with the data, so tasks build and score them one subtree at a time and never hold a full tree.
    """
    spark = training.rows.sparkSession
    n_valid = training.count(fold)
    forests = grow_forests(training, depths, fold, min_leaf_rows)
    sizes = [
        (depth, training.count() - n_valid, n_valid, *size)
        for depth, size in forests.sizes.items()
    ]
    metrics = (
        auc(forests.scores, ["max_depth", "is_held_out"])
        .groupBy("max_depth")
        .agg(
            F.max(when(~col("is_held_out"), col("auc"))).alias("train_auc"),
            F.max(when(col("is_held_out"), col("auc"))).alias("auc"),
        )
    )
    schema = "max_depth int, n_train long, n_valid long, n_leaves long, deepest int"
    results = materialize(
        literal_table(spark, sizes, schema).join(metrics, "max_depth", "left")
    )
    best_depth = results.orderBy(desc_nulls_last("auc"), "max_depth").first().max_depth
    return results.withColumn("is_best", col("max_depth") == best_depth)


def ablate_feature_groups(
    training: TrainingSet,
    groups: Mapping[str, Sequence[str]] = FEATURE_GROUPS,
    fold: int = 0,
) -> DataFrame:
    """Return logistic regression log loss and AUC on ``fold`` with each feature group excluded in turn.

    The ``none`` variant is the baseline and excludes no features.
    """
    spark = training.rows.sparkSession
    feature_names = training.preprocessor.selector.kept
    subsets = {
        excluded: [
            index for index, name in enumerate(feature_names) if name not in group
        ]
        for excluded, group in {"none": (), **groups}.items()
    }
    variants = literal_table(
        spark,
        [(excluded, len(indices)) for excluded, indices in subsets.items()],
        "left_out string, n_features int",
    )
    if min(len(training.labels_in(fold)), len(training.labels_outside(fold))) < 2:
        return variants.withColumns(
            dict.fromkeys(["log_loss", "auc"], lit(None).cast("double"))
        )

    def fit_log_odds(df: DataFrame, indices: list[int]) -> Column:
        features = expr(
            f"array({', '.join(f'features[{index}]' for index in indices)})"
        )
        train_df = df.filter(col("fold") != fold).withColumn("features", features)
        model = logistic_regression().fit_rows(train_df).fitted
        return (
            dot(features, lit(model.coefficients.toArray().tolist())) + model.intercept
        )

    scores = dict(zip(subsets, training.map_fits(fit_log_odds, list(subsets.values()))))
    held_out_df = training.rows.filter(col("fold") == fold).withColumns(scores)
    histogram = compute_score_histogram(
        unpivot_scores(held_out_df, ["label"], dict(zip(scores, scores))), ["model"]
    )
    n_rows = col("n_pos") + col("n_neg")
    log_loss = F.sum(
        n_rows * cross_entropy(col("score"), col("n_pos") / n_rows)
    ) / F.sum(n_rows)
    metrics = (
        compute_operating_points(histogram, ["model"])
        .groupBy(col("model").alias("left_out"))
        .agg(log_loss.alias("log_loss"), area_under_curve().alias("auc"))
    )
    return variants.join(metrics, "left_out")
