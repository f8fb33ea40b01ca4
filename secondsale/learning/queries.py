"""Preprocessing, training and scoring entry points for a marketplace data folder.

Each function builds the features it needs. Tables and models are written to ``output_dir`` using the
``plans.workflow`` layout, or to a new scratch folder if no ``output_dir`` is given.
"""

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, concat_ws, lit, posexplode

from secondsale.features.queries import (
    DEFAULT_CUTOFF,
    train_feature_table,
    train_test_feature_table,
)
from secondsale.features.stages import TEST, TRAIN
from secondsale.functions.vectors import feature_array
from secondsale.learning import experiments
from secondsale.learning.folds import FOLD_KEYS, assign_folds, assign_folds_with_counts
from secondsale.learning.kernel import KernelMap, compare_kernel_approximation
from secondsale.learning.models import SEED, Learner, logistic_regression, random_forest
from secondsale.learning.preprocessing import (
    Preprocessor,
    TrainingSet,
    deduplicate_pairs,
)
from secondsale.learning.scaling import Scaler
from secondsale.learning.selection import (
    N_SELECTED,
    Selector,
    compute_chi2_scores,
    select_features_by_fold,
)
from secondsale.learning.svm import KernelSvm
from secondsale.plans import workflow
from secondsale.plans.backtest import backtest
from secondsale.plans.rescoring import LivePredictions
from secondsale.plans.training import TrainingRun, train
from secondsale.schema import FEATURES, PAIR_KEY
from secondsale.sources.folder import Folder
from secondsale.sources.scratch import output_folder
from secondsale.sources.tables import Marketplace

BACKTEST_CUTOFF = 801

# Separate from the models folder to avoid overwriting the selector and scaler that saved models depend on.
PREPROCESSING = "preprocessing"


def _build_training_features(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> tuple[DataFrame, Folder]:
    output = output_folder(spark, output_dir)
    return (
        train_feature_table(spark, data_dir, (output / workflow.FEATURES).path),
        output,
    )


def _run_cross_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None, *learners: Learner
) -> TrainingRun:
    features, output = _build_training_features(spark, data_dir, output_dir)
    return train(features, output / workflow.MODELS, learners)


def prepare_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> Folder:
    """Save the train and test features, fit and save the ensemble, and return the output folder."""
    output = output_folder(spark, output_dir)
    train_test_feature_table(spark, data_dir, (output / workflow.FEATURES).path)
    workflow.train_on_saved_features(output)
    return output


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the training pairs to five folds, stratified by label."""
    return assign_folds(Marketplace(spark, data_dir).train_pairs)


def feature_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save each training pair's 31 features as an MLlib vector and return one row per vector element."""
    features, output = _build_training_features(spark, data_dir, output_dir)
    vector = array_to_vector(feature_array()).alias("features")
    vectors = output.save(
        "feature_vectors", features.select(*PAIR_KEY, "label", vector)
    )
    return vectors.select(
        *PAIR_KEY,
        "label",
        posexplode(vector_to_array("features")).alias("slot", "feature_value"),
    )


def chi2_feature_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's chi-squared score against the label."""
    return compute_chi2_scores(train_feature_table(spark, data_dir)).drop("chi2_rank")


def select_best_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the top 23 features by chi-squared score, and save the selector and the reduced feature table."""
    features, output = _build_training_features(spark, data_dir, output_dir)
    scores = (output / PREPROCESSING).save("chi2_scores", compute_chi2_scores(features))
    selector = Selector.from_scores(scores)
    selector.save(output / PREPROCESSING)
    output.write_table("selected_features", selector.transform(features))
    new_slot = (
        (array_position(lit(selector.slots), col("slot")) - 1)
        .cast("int")
        .alias("new_slot")
    )
    return scores.filter(col("chi2_rank") <= N_SELECTED).select(
        "slot", "feature", "chi2", "chi2_rank", new_slot
    )


def feature_selection_per_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run feature selection on each fold's training rows to check that the overall selection is stable."""
    features = train_feature_table(spark, data_dir)
    return select_features_by_fold(
        assign_folds_with_counts(features).join(deduplicate_pairs(features), PAIR_KEY)
    )


def standardize_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Scale the training features to zero mean and unit variance, and save the scaler for later runs."""
    features, output = _build_training_features(spark, data_dir, output_dir)
    scaler = Scaler.fit(features)
    scaler.save(output / PREPROCESSING)
    return scaler.transform(features)


def apply_saved_preprocessing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the test features in long format, transformed by a saved selector and scaler fitted on training pairs."""
    output = output_folder(spark, output_dir)
    features = train_test_feature_table(
        spark, data_dir, (output / workflow.FEATURES).path
    )
    Preprocessor.fit(features.filter(col("pair_set") == TRAIN)).save(
        output / PREPROCESSING
    )
    preprocessor = Preprocessor.load(output / PREPROCESSING)
    slot = lit(preprocessor.selector.slots)[col("new_slot")].alias("slot")
    return (
        preprocessor.transform(features.filter(col("pair_set") == TEST))
        .select(*PAIR_KEY, posexplode("features").alias("new_slot", "scaled_value"))
        .select(*PAIR_KEY, slot, "new_slot", "scaled_value")
    )


def approx_kernel_map(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the SVM's kernel map and each pair's mapped vector, and compare the approximate and exact kernels."""
    features, output = _build_training_features(spark, data_dir, output_dir)
    preprocessor = Preprocessor.fit(features)
    kernel_map = KernelMap.draw(N_SELECTED, SEED)
    preprocessor.save(output / PREPROCESSING)
    kernel_map.save(output / PREPROCESSING)
    mapped = preprocessor.transform(deduplicate_pairs(features)).withColumn(
        "mapped", kernel_map.mapped_column()
    )
    return compare_kernel_approximation(
        output.save("mapped_pairs", mapped), KernelMap.load(output / PREPROCESSING)
    )


def forest_cv_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each training pair's out-of-fold repeat-purchase probability from the 60-tree random forest."""
    run = _run_cross_validation(spark, data_dir, output_dir, random_forest())
    return run.out_of_fold_scores().select(*FOLD_KEYS, "score")


def svm_cv_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each training pair's out-of-fold repeat-purchase probability from the calibrated kernel SVM."""
    run = _run_cross_validation(spark, data_dir, output_dir, KernelSvm())
    return run.out_of_fold_scores().select(*FOLD_KEYS, "score")


def logistic_cv_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return out-of-fold probabilities from logistic regression, a cheap baseline that the ensemble should beat."""
    run = _run_cross_validation(spark, data_dir, output_dir, logistic_regression())
    return run.out_of_fold_scores().select(*FOLD_KEYS, "score")


def blend_cv_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each training pair's out-of-fold SVM and forest probabilities, and their mean."""
    run = _run_cross_validation(
        spark, data_dir, output_dir, KernelSvm(), random_forest()
    )
    return run.out_of_fold_scores().select(
        *FOLD_KEYS, "svm_score", "forest_score", "score"
    )


def train_ensemble(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full training job and report AUC and confusion matrix counts for the ten models and their blend."""
    _, output = _build_training_features(spark, data_dir, output_dir)
    return workflow.train_on_saved_features(output).report()


def ensemble_roc_curves(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the ensemble and return the ROC curves of its SVMs, forests and blend on their validation folds."""
    _, output = _build_training_features(spark, data_dir, output_dir)
    return workflow.train_on_saved_features(output).roc_curves()


def resume_training(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_initial_fits: int = 7,
) -> DataFrame:
    """Stop and resume training, then report which models were reused and their AUC before and after."""
    _, output = _build_training_features(spark, data_dir, output_dir)
    partial_report = workflow.train_on_saved_features(
        output, max_fits=max_initial_fits
    ).report()
    auc_before = output.save(
        "report_before_stop",
        partial_report.select("model", "fold", col("auc").alias("auc_before_stop")),
    )
    resumed_run = workflow.train_on_saved_features(output, resume=True)
    is_reused = concat_ws("/", "model", "fold").isin(
        [f"{family}/{fold}" for family, fold in resumed_run.reused]
    )
    return (
        resumed_run.report()
        .filter(col("model") != "blend")
        .join(auc_before, ["model", "fold"], "left")
        .select(
            "model",
            "fold",
            is_reused.alias("reused"),
            "n_train",
            "auc_before_stop",
            "auc",
        )
    )


def score_test_pairs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train, save and reload the ensemble, then score every test pair and write the prediction file."""
    return workflow.predict(
        prepare_scoring(spark, data_dir, output_dir),
        Marketplace(spark, data_dir).test_pairs,
    )


def rescore_after_batches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply incremental batches to the saved predictions, initializing them if needed, and return the changes."""
    market = Marketplace(spark, data_dir)
    predictions = LivePredictions(output_folder(spark, output_dir))
    if not predictions.batches:
        predictions.start(
            market.log, market.profiles, market.train_pairs, market.test_pairs
        )
    return predictions.refresh(market.batches)


def forest_depth_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare model size and fold 0 performance for forests of depth 5, 10 and 30 with no minimum leaf size."""
    features, output = _build_training_features(spark, data_dir, output_dir)
    return experiments.search_forest_depths(
        TrainingSet.prepare(features, output / "depth_search")
    )


def forest_feature_importance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the importances of the selected features in each fold's forest."""
    run = _run_cross_validation(spark, data_dir, output_dir, random_forest())
    return experiments.compute_forest_importances(run.training, run.families[0])


def svm_parameter_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare the SVM's default cost and gamma with five other settings, validated on fold 0."""
    features, output = _build_training_features(spark, data_dir, output_dir)
    return experiments.search_svm_settings(
        TrainingSet.prepare(features, output / "svm_search")
    )


def feature_group_ablation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Measure each feature group's contribution to a logistic regression to see which stages justify their cost."""
    features, output = _build_training_features(spark, data_dir, output_dir)
    return experiments.ablate_feature_groups(
        TrainingSet.prepare(features, output / "ablation", k=len(FEATURES))
    )


def time_split_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_cutoff: int = BACKTEST_CUTOFF,
    test_cutoff: int = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train a forest on an earlier period and return scores and actual outcomes for a later period's pairs."""
    market = Marketplace(spark, data_dir)
    return backtest(
        market.log,
        market.profiles,
        train_cutoff,
        test_cutoff,
        output_folder(spark, output_dir),
    )
