"""Tests for the training and scoring jobs on about 3,000 labelled pairs."""

from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, lit, xxhash64

from secondsale.learning import queries
from secondsale.learning.ensemble import Ensemble
from secondsale.learning.models import random_forest
from secondsale.learning.sql import STRATIFIED_FOLDS
from secondsale.learning.svm import KernelSvm
from secondsale.plans.backtest import REPORT, backtest
from secondsale.plans.training import OUT_OF_FOLD_SCORES, train
from secondsale.reports import prospects
from secondsale.schema import (
    LOG_SCHEMA,
    PAIR_KEY,
    PROFILE_SCHEMA,
    TEST_PAIR_SCHEMA,
    TRAIN_PAIR_SCHEMA,
)
from secondsale.sources.folder import Folder
from secondsale.sources.literal import literal_table
from secondsale.sources.tables import Marketplace
from tests.building import make_action, settings
from tests.comparing import (
    assert_matches_sql,
    assert_rows,
    pairwise_auc,
    get_physical_plan,
)


@pytest.fixture(scope="module")
def trained(spark, medium_features, tmp_path_factory):
    """Stop a training run after seven models, simulate a partially written eighth, then resume the run."""
    folder = Folder(spark, str(tmp_path_factory.mktemp("models")))
    partial_report = train(medium_features, folder, max_fits=7).report().toPandas()
    with pytest.raises(FileNotFoundError, match="not finished"):
        Ensemble.load(folder)
    partial_model_dir = Path(folder.path, "forest", "fold_2")
    (partial_model_dir / "mllib").mkdir(parents=True)
    (partial_model_dir / "model.json").write_text('{"run_id": "')

    run = train(medium_features, folder, resume=True)
    report = run.report().toPandas().set_index(["model", "fold"])
    features = medium_features.toPandas()
    return SimpleNamespace(
        folder=folder,
        run=run,
        before=partial_report.set_index(["model", "fold"]),
        report=report,
        scores=folder.read_table(OUT_OF_FOLD_SCORES).toPandas(),
        yardstick=pairwise_auc(features.pair_buys, features.label),
        ensemble=Ensemble.load(folder),
    )


def test_resume_reuses_only_completed_models(trained):
    assert trained.run.reused == {("svm", fold) for fold in range(5)} | {
        ("forest", 0),
        ("forest", 1),
    }
    assert set(trained.before.index) == trained.run.reused | {
        ("blend", 0),
        ("blend", 1),
    }
    assert (
        trained.report.auc[trained.before.index].tolist() == trained.before.auc.tolist()
    )


def test_every_training_row_is_scored_once_in_its_fold(trained, medium_market):
    scores = trained.folder.read_table(OUT_OF_FOLD_SCORES)
    assert_matches_sql(
        scores.select(*PAIR_KEY, "label", "fold"), medium_market, STRATIFIED_FOLDS
    )


@pytest.mark.parametrize("column", ["svm_score", "forest_score", "score"])
def test_out_of_fold_scores_are_calibrated_and_beat_purchase_count_baseline(
    trained, column
):
    scores = trained.scores
    assert scores[column].between(0, 1).all()
    assert abs(scores[column].mean() - scores.label.mean()) < 0.01
    assert pairwise_auc(scores[column], scores.label) > trained.yardstick + 0.03


def test_report_metrics_match_saved_scores(trained):
    assert len(trained.report) == 15
    for (model, fold), row in trained.report.iterrows():
        val_pdf = trained.scores[trained.scores.fold == fold]
        train_pdf = trained.scores[trained.scores.fold != fold]
        assert (row.n_valid, row.n_train, row.n_train_pos) == (
            len(val_pdf),
            len(train_pdf),
            train_pdf.label.sum(),
        )
        if model == "blend":
            assert row.auc == pytest.approx(
                pairwise_auc(
                    (val_pdf.svm_score + val_pdf.forest_score) / 2, val_pdf.label
                )
            )
            assert row[["tn", "fp", "fn", "tp"]].isna().all()
        else:
            assert row.auc == pytest.approx(
                pairwise_auc(val_pdf[f"{model}_score"], val_pdf.label)
            )
            decisions = train_pdf[f"{model}_decisions"].map(
                lambda by_fold, fold=fold: by_fold[fold]
            )
            assert [row.tn, row.fp, row.fn, row.tp] == np.bincount(
                2 * train_pdf.label + decisions
            ).tolist()


def test_fresh_run_or_changed_hyperparameters_invalidate_saved_models(
    medium_features, folder
):
    negatives, positives = (
        medium_features.where(col("label") == label) for label in (0, 1)
    )
    train(negatives, folder, [random_forest()])
    assert not train(
        negatives, folder, [random_forest(max_depth=3)], resume=True
    ).reused
    train(positives, folder, [random_forest(max_depth=3)], max_fits=1)
    assert train(
        positives, folder, [random_forest(max_depth=3)], resume=True
    ).reused == {("forest", 0)}
    assert Ensemble.load(folder).score(negatives).select(
        "score"
    ).distinct().collect() == [(1.0,)]


def test_seeded_forests_are_deterministic_across_cores_and_partitioning(
    spark, medium_features, folder, monkeypatch
):
    def train_and_score(n_cores: int):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", n_cores)
        conf = {
            "spark.sql.shuffle.partitions": str(n_cores),
            "spark.sql.leafNodeDefaultParallelism": str(n_cores),
        }
        with settings(spark, conf):
            features = folder.save(
                f"features{n_cores}", medium_features.repartition(n_cores)
            )
            run = train(
                features, folder / f"models{n_cores}", [random_forest(n_trees=10)]
            )
            assert run.training.map_fits(
                lambda df, _: df.rdd.getNumPartitions(), [0]
            ) == [3]
            return (
                run.out_of_fold_scores()
                .select(*PAIR_KEY, "label", "fold", "score")
                .collect()
            )

    assert_rows(train_and_score(2), train_and_score(7), tolerance=0)


def test_map_fits_shares_cached_dataframe_and_unpersists_it(trained):
    def capture_plan(df, fold: int) -> tuple:
        return df, get_physical_plan(df.where(col("fold") != fold))

    for df, plan in trained.run.training.map_fits(capture_plan, [0, 1]):
        assert "InMemoryTableScan" in plan and not df.storageLevel.useMemory


def test_report_omits_blend_before_any_forest_is_trained(medium_features, folder):
    report = train(medium_features.where("label = 0"), folder, max_fits=2).report()
    assert_rows(report.select("model", "fold"), [("svm", 0), ("svm", 1)])


def test_svm_scores_stay_calibrated_under_user_skew(medium_features, folder):
    hot_user = medium_features.orderBy(desc("user_buys"), "user_id").first()
    hot_user_cols = {
        name: lit(hot_user[name]).cast(dtype)
        for name, dtype in medium_features.dtypes
        if "user_" in name
    }
    sampled_df = medium_features.where(xxhash64(*PAIR_KEY) % 2 == 0).withColumn(
        "seller_id", xxhash64(*PAIR_KEY)
    )
    skewed_df = folder.save(
        "features", medium_features.union(sampled_df.withColumns(hot_user_cols))
    )
    scores = train(skewed_df, folder, [KernelSvm()]).out_of_fold_scores().toPandas()
    assert abs(scores.score.mean() - scores.label.mean()) < 0.03


def test_prospects_and_forecasts_per_seller(spark):
    rows = [(3, 1, 0.9), (2, 1, 0.5), (1, 1, 0.5), (1, 2, 0.1)]
    scores = literal_table(spark, rows, "user_id long, seller_id long, score double")
    train_pairs = literal_table(
        spark, [(1, 1, 1), (1, 1, 1), (2, 1, 0), (1, 3, 1)], TRAIN_PAIR_SCHEMA
    )
    assert_rows(
        prospects.best_prospects(scores, k=2),
        [(1, 1, 3, 0.9), (1, 2, 1, 0.5), (2, 1, 1, 0.1)],
    )
    assert_rows(
        prospects.expected_returns(scores, train_pairs),
        [(1, 3, 1.9, 1, 2 / 3), (2, 1, 0.1, 0, None)],
    )


def test_time_split_backtest_beats_purchase_count_baseline(
    spark, medium_market, folder
):
    scores = queries.time_split_backtest(spark, medium_market, folder.path).toPandas()
    auc_by_model = dict(folder.read_table(REPORT).select("model", "auc").collect())
    assert auc_by_model["model"] == pytest.approx(
        pairwise_auc(scores.score, scores.label)
    )
    assert auc_by_model["model"] > auc_by_model["pair_buys"]


def test_future_rows_affect_backtest_labels_without_leaking_into_scores(
    spark, odd_market, folder
):
    market = Marketplace(spark, odd_market)
    with_future, without_future = (
        backtest(
            log_df,
            market.profiles,
            801,
            1001,
            folder / name,
            random_forest(min_leaf_rows=2),
        )
        for name, log_df in (
            ("actual", market.log),
            ("cut", market.log.where("time_stamp < 1001")),
        )
    )
    assert_rows(with_future.drop("label"), without_future.drop("label"), tolerance=0)
    assert with_future.select("score").distinct().count() > 10
    assert (
        without_future.where("label = 1").isEmpty()
        and not with_future.where("label = 1").isEmpty()
    )


def test_backtest_without_training_pairs_returns_null_scores(spark, folder):
    log_df = literal_table(
        spark, [make_action(1, 1, 901), make_action(1, 1, 1101)], LOG_SCHEMA
    )
    assert_rows(
        backtest(log_df, literal_table(spark, [], PROFILE_SCHEMA), 801, 1001, folder),
        [(1, 1, 1, None)],
    )
