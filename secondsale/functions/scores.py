"""Column expressions for scores and probabilities."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, log1p

DECISION_THRESHOLD = 0.5


def blend(*scores: Column | str) -> Column:
    """Return the unweighted mean of the scores."""
    columns = [col(score) if isinstance(score, str) else score for score in scores]
    return reduce(operator.add, columns) / len(columns)


def hard_label(score: Column) -> Column:
    """Return 1 for scores above 0.5 and 0 for scores at or below it."""
    return (score > DECISION_THRESHOLD).cast("int")


def sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def cross_entropy(log_odds: Column, target: Column) -> Column:
    """Compute the logistic loss for a target in [0, 1], avoiding overflow and catastrophic cancellation."""
    return log_odds * ((log_odds > 0).cast("double") - target) + log1p(
        exp(-F.abs(log_odds))
    )
