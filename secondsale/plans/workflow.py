"""Pipeline steps from raw input to the prediction file. Each step reads the previous step's saved output.

=============  ==========================================================================
Subfolder      Content
=============  ==========================================================================
``loaded``     Typed log, profiles and pairs, and quarantined invalid rows
``features``   Intermediate tables and the final feature table
``models``     Selector, scaler, folds, ten models, out-of-fold scores and the report
``new_pairs``  A pair file supplied after training, its quarantined rows and its features
``scores``     Scores per pair, predictions per test row, and the CSV file
=============  ==========================================================================
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from secondsale.features.stages import TEST, TRAIN, combine_pair_sets
from secondsale.plans.feature_build import build_features, read_features
from secondsale.plans.scoring import (
    PREDICTIONS,
    deliver_predictions,
    score_pairs,
    with_predictions,
)
from secondsale.plans.training import TrainingRun, train
from secondsale.sources.csv_files import load_files
from secondsale.sources.folder import Folder
from secondsale.sources.pair_file import PairFile
from secondsale.sources.prediction_file import write_predictions

LOADED = "loaded"
FEATURES = "features"
MODELS = "models"
NEW_PAIRS = "new_pairs"
SCORES = "scores"

# Metadata record with the paths of the run's typed ``log``, ``profiles``, ``train_pairs`` and optional ``test_pairs``.
INPUTS = "inputs"


def extract_features(
    csv_paths: Mapping[str, str],
    output: Folder,
    *,
    purchases_only: bool = False,
    resume: bool = False,
) -> DataFrame:
    """Load each input from its CSV file or directory, then run ``features_from_tables``."""
    load_files(csv_paths, output / LOADED, resume)
    parquet_paths = {table: (output / LOADED / table).path for table in csv_paths}
    return features_from_tables(
        parquet_paths, output, purchases_only=purchases_only, resume=resume
    )


def features_from_tables(
    paths: Mapping[str, str],
    output: Folder,
    *,
    purchases_only: bool = False,
    resume: bool = False,
) -> DataFrame:
    """Build features for the training pairs and any test pairs from Parquet inputs."""
    output.write_record(
        INPUTS, {"paths": dict(paths), "purchases_only": purchases_only}
    )
    log, profiles, pairs = (
        _read_input(output, table) for table in ("log", "profiles", "train_pairs")
    )
    if "test_pairs" in paths:
        pairs = combine_pair_sets(pairs, _read_input(output, "test_pairs"))
    return build_features(
        log,
        profiles,
        pairs,
        output / FEATURES,
        purchases_only=purchases_only,
        resume=resume,
    )


def read_saved_features(output: Folder, pair_set: str) -> DataFrame:
    """Read the saved training or test features. A table without a ``pair_set`` column is returned unfiltered."""
    features = read_features(output / FEATURES)
    if "pair_set" not in features.columns:
        return features
    return features.filter(col("pair_set") == pair_set).drop("pair_set")


def train_on_saved_features(output: Folder, **options) -> TrainingRun:
    """Train and save the ensemble on the stored training features; see ``train`` for the options."""
    return train(read_saved_features(output, TRAIN), output / MODELS, **options)


def score_saved_features(
    output: Folder, requested_pairs: DataFrame | None = None
) -> DataFrame:
    """Score ``requested_pairs``, by default all stored test pairs, with the saved ensemble."""
    return score_pairs(
        read_saved_features(output, TEST),
        output / MODELS,
        output / SCORES,
        requested_pairs,
    )


def predict(output: Folder, test_pairs: DataFrame | None = None) -> DataFrame:
    """Score pairs, by default the run's own test pairs, and write the prediction file.

    A pair without stored features is treated as having no activity. ``predict_file`` builds features for new pairs.
    """
    if test_pairs is None:
        test_pairs = _read_input(output, "test_pairs")
    return deliver_predictions(
        test_pairs, score_saved_features(output, test_pairs), output / SCORES
    )


def predict_file(output: Folder, csv_path: str) -> DataFrame:
    """Score a CSV file of unseen pairs, preserving its original columns in the prediction file.

    Their features are built together with those of the training pairs, from the run's inputs. Nothing is refitted.
    If the log and profiles are unchanged, counts that don't depend on the pairs are reused from the run's tables.
    """
    pair_file = PairFile.load(csv_path, output / NEW_PAIRS)
    build_features(
        _read_input(output, "log"),
        _read_input(output, "profiles"),
        combine_pair_sets(_read_input(output, "train_pairs"), pair_file.rows),
        output / NEW_PAIRS / FEATURES,
        purchases_only=output.require_record(INPUTS)["purchases_only"],
        earlier=output / FEATURES,
    )
    scores = score_pairs(
        read_saved_features(output / NEW_PAIRS, TEST), output / MODELS, output / SCORES
    )
    saved_predictions = (output / SCORES).save(
        PREDICTIONS, with_predictions(pair_file.rows, scores)
    )
    predictions = pair_file.with_own_names(saved_predictions, "score", "label")
    write_predictions(predictions, output / SCORES)
    return predictions


def _read_input(output: Folder, table: str) -> DataFrame:
    paths = output.require_record(INPUTS)["paths"]
    if table not in paths:
        raise FileNotFoundError(f"The run in {output.path} was given no {table}")
    return output.spark.read.parquet(paths[table])
