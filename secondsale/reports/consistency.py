"""Data quality checks for inconsistencies across the input tables that would distort features."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit

from secondsale.functions.actions import is_purchase
from secondsale.schema import PAIR_KEY


def consistency_report(
    log: DataFrame, profiles: DataFrame, train_pairs: DataFrame, test_pairs: DataFrame
) -> DataFrame:
    """Return one row per ``check_name`` with ``n_found``, the number of items, users or pairs that fail the check."""
    violation_counts = [
        _count_item_violations(log),
        _count_user_violations(log, profiles),
        _count_pair_violations(log, train_pairs, test_pairs),
    ]
    return reduce(DataFrame.unionByName, violation_counts)


def _count_item_violations(log: DataFrame) -> DataFrame:
    return _count_groups(
        log,
        ["item_id"],
        item_in_several_categories=_has_multiple_values("cat_id"),
        item_at_several_sellers=_has_multiple_values("seller_id"),
    )


def _count_user_violations(log: DataFrame, profiles: DataFrame) -> DataFrame:
    return _count_groups(
        _union_with_source_flags(log=log.select("user_id"), profiles=profiles),
        ["user_id"],
        user_without_profile=count("in_profiles") == 0,
        profile_conflict=_has_multiple_values("age_range")
        | _has_multiple_values("gender"),
    )


def _count_pair_violations(
    log: DataFrame, train_pairs: DataFrame, test_pairs: DataFrame
) -> DataFrame:
    n_train = count("in_train")
    n_test = count("in_test")
    no_purchase = count("in_purchases") == 0
    return _count_groups(
        _union_with_source_flags(
            train=train_pairs,
            test=test_pairs.select(*PAIR_KEY),
            purchases=log.filter(is_purchase()).select(*PAIR_KEY),
        ),
        PAIR_KEY,
        train_pair_repeated=n_train > 1,
        test_pair_repeated=n_test > 1,
        train_label_conflict=_has_multiple_values("label"),
        pair_in_train_and_test=(n_train > 0) & (n_test > 0),
        train_pair_without_purchase=(n_train > 0) & no_purchase,
        test_pair_without_purchase=(n_test > 0) & no_purchase,
    )


def _has_multiple_values(column: str) -> Column:
    return F.min(column) < F.max(column)


def _union_with_source_flags(**tables: DataFrame) -> DataFrame:
    """Union the tables, flagging each row's source as ``in_<name>``, so that one shuffle can replace their joins."""
    flagged_dfs = [
        df.withColumn(f"in_{name}", lit(True)) for name, df in tables.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), flagged_dfs
    )


def _count_groups(df: DataFrame, keys: list[str], **checks: Column) -> DataFrame:
    return (
        df.groupBy(*keys)
        .agg(*[condition.alias(name) for name, condition in checks.items()])
        .agg(*[count_if(name).alias(name) for name in checks])
        .unpivot([], list(checks), "check_name", "n_found")
    )
