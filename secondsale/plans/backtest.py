"""Out-of-time backtest: train on an earlier period and predict repeat buyers in a later one."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from secondsale.evaluation.metrics import auc, unpivot_scores
from secondsale.features.history import filter_before_cutoff
from secondsale.learning.cross_validation import cross_validate
from secondsale.learning.ensemble import Ensemble
from secondsale.learning.folds import NO_FOLD
from secondsale.learning.models import Learner, random_forest
from secondsale.learning.preprocessing import TrainingSet
from secondsale.plans.feature_build import build_features_at
from secondsale.schema import PAIR_KEY
from secondsale.session import run_concurrently
from secondsale.sources.folder import Folder

SCORES = "backtest_scores"
REPORT = "backtest_report"


def backtest(
    log: DataFrame,
    profiles: DataFrame,
    train_cutoff: int,
    test_cutoff: int,
    output: Folder,
    learner: Learner | None = None,
) -> DataFrame:
    """Return scores and repeat-purchase labels for pairs with a purchase before ``test_cutoff``.

    The model (a random forest by default) is trained on repeat purchases between the two cut-offs. Rows at or
    after ``test_cutoff`` never affect a score. The saved report compares its AUC with a ``pair_buys`` baseline.
    """
    if train_cutoff >= test_cutoff:
        raise ValueError("The training cut-off must come before the test cut-off")

    def train_model() -> Ensemble | None:
        train_features = build_features_at(
            filter_before_cutoff(log, test_cutoff),
            profiles,
            train_cutoff,
            output / "earlier",
        )
        training = TrainingSet.prepare(train_features, output / "earlier")
        if not training.counts:
            return None
        return Ensemble(
            training.preprocessor,
            [cross_validate(training, learner or random_forest(), [NO_FOLD])],
        )

    model, test_features = run_concurrently(
        output.spark,
        train_model,
        lambda: build_features_at(log, profiles, test_cutoff, output / "later"),
    )
    test_features = test_features.withColumn(
        "yardstick", col("pair_buys").cast("double")
    )
    scored = (
        model.score(test_features)
        if model
        else test_features.withColumn("score", lit(None).cast("double"))
    )
    scores = output.save(
        SCORES, scored.select(*PAIR_KEY, "label", "score", "yardstick")
    )
    unpivoted = unpivot_scores(
        scores, ["label"], {"model": "score", "pair_buys": "yardstick"}
    ).dropna(subset="score")
    output.write_table(REPORT, auc(unpivoted, ["model"]))
    return scores.drop("yardstick")
