"""Command-line interface: ``python -m secondsale STEP... --output FOLDER``, plus the inputs each step requires."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from secondsale.learning import experiments
from secondsale.learning.models import MAX_DEPTH, MIN_LEAF_ROWS, random_forest
from secondsale.learning.preprocessing import TrainingSet
from secondsale.learning.svm import KernelSvm
from secondsale.plans import workflow
from secondsale.session import build_session
from secondsale.sources.csv_files import LAYOUTS, export_paths
from secondsale.sources.folder import Folder
from secondsale.sources.prediction_file import PREDICTION_FILE

DEFAULT_STEPS = ("features", "train", "test")
STEPS = ("features", "depths", "train", "test", "score")


def parse_arguments(argv: Sequence[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        "secondsale", description="Predict who will buy from a seller again."
    )
    parser.add_argument(
        "steps",
        nargs="+",
        choices=[*STEPS, "all"],
        help=f"the steps to run, always in this order; all stands for {', '.join(DEFAULT_STEPS)}",
    )
    parser.add_argument(
        "--output", required=True, help="folder for tables, models and predictions"
    )
    parser.add_argument(
        "--resume",
        action="store_true",
        help="reuse what a stopped run on the same input completed",
    )

    inputs = parser.add_argument_group("features")
    inputs.add_argument(
        "--input",
        help=f"folder with the subfolders {', '.join(LAYOUTS)}; the last is optional",
    )
    for table in LAYOUTS:
        inputs.add_argument(
            f"--{table.replace('_', '-')}",
            metavar="PATH",
            help="file or folder; overrides --input",
        )
    inputs.add_argument(
        "--format",
        choices=["csv", "parquet"],
        default="csv",
        help="of the inputs (default: csv)",
    )
    inputs.add_argument(
        "--purchases-only",
        action="store_true",
        help="take a pair's own features from purchases alone",
    )

    forest = parser.add_argument_group("depths and train")
    forest.add_argument(
        "--depths",
        type=int,
        nargs="+",
        default=experiments.DEPTHS,
        help="tree depths to compare",
    )
    forest.add_argument(
        "--max-depth",
        type=int,
        default=MAX_DEPTH,
        help="tree depth to train with, up to 30",
    )
    forest.add_argument(
        "--min-leaf-rows",
        type=int,
        help=f"default: 1 for depths, {MIN_LEAF_ROWS} for train",
    )

    parser.add_argument_group("score").add_argument(
        "--pairs", help="CSV file of new pairs, with any further columns"
    )

    args = parser.parse_args(argv)
    if "all" in args.steps:
        args.steps += DEFAULT_STEPS
    has_inputs = args.input or (args.log and args.profiles and args.train_pairs)
    if "features" in args.steps and not has_inputs:
        parser.error(
            "the features step needs --input, or else --log, --profiles and --train-pairs"
        )
    if "score" in args.steps and not args.pairs:
        parser.error("the score step needs --pairs")
    return args


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = parse_arguments(argv)
    output = Folder(spark or build_session(), args.output)
    if "features" in args.steps:
        paths = export_paths(Folder(output.spark, args.input)) if args.input else {}
        paths |= {table: path for table in LAYOUTS if (path := getattr(args, table))}
        build_features = (
            workflow.extract_features
            if args.format == "csv"
            else workflow.features_from_tables
        )
        build_features(
            paths, output, purchases_only=args.purchases_only, resume=args.resume
        )
        print(f"Features are in {(output / workflow.FEATURES).path}")
    if "depths" in args.steps:
        training_set = TrainingSet.prepare(
            workflow.read_saved_features(output, workflow.TRAIN),
            output / "depth_search",
        )
        experiments.search_forest_depths(
            training_set, args.depths, args.min_leaf_rows or 1
        ).show()
    if "train" in args.steps:
        forest = random_forest(
            max_depth=args.max_depth, min_leaf_rows=args.min_leaf_rows or MIN_LEAF_ROWS
        )
        run = workflow.train_on_saved_features(
            output, learners=[KernelSvm(), forest], resume=args.resume
        )
        run.report().orderBy("model", "fold").show()
    if "test" in args.steps:
        workflow.predict(output)
    if "score" in args.steps:
        workflow.predict_file(output, args.pairs)
    if {"test", "score"} & set(args.steps):
        print(f"Predictions are in {(output / workflow.SCORES / PREDICTION_FILE).path}")
