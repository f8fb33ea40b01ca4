"""Tests for building features for pairs that arrive after the feature job has run."""

from secondsale.plans.feature_build import (
    SELLER_PAIR_FEATURES,
    FeatureBuild,
    build_features,
)
from secondsale.sources.folder import Folder
from secondsale.sources.tables import Marketplace
from tests.comparing import assert_rows


def test_new_pairs_reuse_aggregates_only_if_inputs_are_unchanged(
    spark, odd_market, folder, monkeypatch
):
    market = Marketplace(spark, odd_market)
    earlier_folder = folder / "earlier"
    log = folder.save("actions", market.log)
    profiles = market.profiles
    pairs = market.test_pairs
    build_features(log, profiles, market.train_pairs, earlier_folder)
    expected_df = build_features(log, profiles, pairs, folder / "anew")
    original_write_table = Folder.write_table
    tables_scanning_log = []

    def spy_write_table(output: Folder, name: str, df, *partition_by) -> None:
        if any("/actions/" in path for path in df.inputFiles()):
            tables_scanning_log.append(name)
        original_write_table(output, name, df, *partition_by)

    monkeypatch.setattr(Folder, "write_table", spy_write_table)
    actual_df = build_features(
        log, profiles, pairs, folder / "later", earlier=earlier_folder
    )
    assert_rows(actual_df, expected_df)
    assert actual_df.dtypes == expected_df.dtypes and tables_scanning_log == [
        SELLER_PAIR_FEATURES
    ]

    other_folder = folder / "other"
    assert (
        FeatureBuild.start(
            log, profiles.filter("false"), pairs, other_folder, earlier=earlier_folder
        )
        .profiles()
        .isEmpty()
    )
    empty_log = folder.save("actions", market.log.filter("false"))
    assert (
        FeatureBuild.start(
            empty_log, profiles, pairs, other_folder, earlier=earlier_folder
        )
        .purchases()
        .isEmpty()
    )
