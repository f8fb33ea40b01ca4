"""Tests for the feature job: hand-computed results on a small log, resumed runs and incremental refreshes."""

import random

import pytest
from pyspark.sql.functions import col, expr

from secondsale.plans import feature_build
from secondsale.plans.feature_build import (
    FeatureBuild,
    build_features,
    build_features_at,
    read_features,
)
from secondsale.plans.feature_refresh import TOTALS, USER_DAYS, FeatureStore
from secondsale.schema import BATCH_SCHEMA, FEATURES, LOG_SCHEMA, PAIR_KEY
from secondsale.sources.literal import literal_table
from secondsale.sources.tables import Marketplace
from secondsale.sources.versions import latest_version
from tests.building import (
    LARGE_DATA_SETTINGS,
    SimulatedCrash,
    SpyFolder,
    make_action,
    settings,
    write_marketplace,
)
from tests.comparing import assert_rows, get_physical_plan

USER_LOG = [
    (1, 100, 1, 10, 7, 1101, 0),
    (1, 100, 1, 10, 7, 1102, 0),
    (1, 100, 1, 10, 7, 1103, 0),
    (1, 100, 1, 10, 7, 1103, 0),
    (1, 100, 1, 10, 7, 1103, 3),
    (1, 100, 1, 10, 7, 1104, 1),
    (1, 200, 2, 10, None, 1104, 1),
    (1, 100, 1, 10, 7, 1105, 2),
    (1, 100, 1, 10, 7, 1111, 2),
    (1, 200, 2, 10, None, 1111, 2),
    (2, 100, 1, 10, 7, 1111, 2),
    (2, 100, 1, 10, 7, 1111, 2),
    (2, 102, 1, 20, 8, 1110, 2),
    (3, 101, 1, 10, 7, 1110, 2),
    (3, 101, 1, 10, 7, 1111, 2),
    (3, 100, 1, 10, 7, 1111, 2),
    (4, 201, 2, 20, 8, 1111, 2),
    (4, 103, 1, 30, 9, 1101, 0),
    (4, 203, 2, 30, 9, 1102, 0),
    (4, 300, 3, 30, 9, 1101, 3),
    (5, 202, 2, 40, 9, 1111, 2),
]
PROFILES = [
    (1, 5, 1),
    (2, None, None),
    (3, 3, 0),
    (4, 0, 2),
    (5, None, None),
    (6, 4, 1),
]
PAIRS = [
    (1, 10, 1),
    (2, 10, 0),
    (2, 20, 0),
    (4, 20, 1),
    (4, 30, 0),
    (5, 40, 0),
    (6, 50, 0),
]

# One value per pair. The last pair has no log records, although its user has a profile.
EXPECTED_FEATURES = {
    "user_buy_days": [2, 2, 2, 1, 1, 1, 0],
    "user_repeat_sellers": [1, 0, 0, 0, 0, 0, 0],
    "user_buys": [3, 3, 3, 1, 1, 1, 0],
    "user_favs": [1, 0, 0, 1, 1, 0, 0],
    "user_carts": [2, 0, 0, 0, 0, 0, 0],
    "user_click_days": [3, 0, 0, 2, 2, 0, 0],
    "user_age_range": [5, 3, 3, 0, 0, None, None],
    "user_gender": [1, 0, 0, 2, 2, None, None],
    "seller_sales": [8, 8, 2, 2, 0, 1, 0],
    "seller_buyers": [3, 3, 2, 2, 0, 1, 0],
    "seller_repeat_buyers": [2, 2, 0, 0, 0, 0, 0],
    "seller_favs": [1, 1, 0, 0, 1, 0, 0],
    "seller_carts": [2, 2, 0, 0, 0, 0, 0],
    "seller_mode_age_range": [3, 3, 0, 0, None, None, None],
    "seller_mode_gender": [0, 0, 2, 2, None, None, None],
    "pair_click_days": [3, 0, 0, 0, 2, 0, 0],
    "pair_favs": [1, 0, 0, 0, 1, 0, 0],
    "pair_carts": [2, 0, 0, 0, 0, 0, 0],
    "pair_buys": [3, 2, 1, 1, 0, 1, 0],
    "item_sales_max": [4, 4, 1, 1, None, 1, None],
    "item_sales_min": [1, 1, 1, 1, None, 1, None],
    "item_sales_mean": [2.5, 2.5, 1.0, 1.0, None, 1.0, None],
    "item_repeat_max": [1, 1, 0, 0, None, 0, None],
    "item_repeat_min": [0, 0, 0, 0, None, 0, None],
    "item_repeat_mean": [0.5, 0.5, 0.0, 0.0, None, 0.0, None],
    "share_max": [1 / 2, 1 / 2, 1 / 8, 1 / 3, None, 1 / 3, None],
    "share_min": [1 / 3, 1 / 2, 1 / 8, 1 / 3, None, 1 / 3, None],
    "share_mean": [5 / 12, 1 / 2, 1 / 8, 1 / 3, None, 1 / 3, None],
    "cat_sellers_max": [4, 3, 3, 4, None, 4, None],
    "cat_repeat_buyers_max": [3, 3, 3, 0, None, 0, None],
    "cat_sales_max": [8, 8, 8, 3, None, 3, None],
}


def build_expected_rows(**overrides):
    return [
        (*pair, *values)
        for pair, values in zip(PAIRS, zip(*(EXPECTED_FEATURES | overrides).values()))
    ]


@pytest.fixture
def inputs(spark, tmp_path):
    market = Marketplace(
        spark,
        write_marketplace(
            tmp_path / "in", user_log=USER_LOG, user_info=PROFILES, train_pairs=PAIRS
        ),
    )
    return market.log, market.profiles, market.train_pairs


def test_features_match_expected_values_regardless_of_row_order(spark, inputs, folder):
    shuffled_log = literal_table(
        spark, random.Random(1).sample(USER_LOG, len(USER_LOG)), LOG_SCHEMA
    ).repartition(5)
    features_df = build_features(shuffled_log, *inputs[1:], folder)
    assert features_df.columns == [*PAIR_KEY, "label", *EXPECTED_FEATURES]
    assert_rows(features_df, build_expected_rows())


def test_time_stamp_column_accepts_date_type(inputs, folder):
    log, profiles, pairs = inputs
    log_with_dates = log.withColumn(
        "time_stamp", expr("make_date(2020, time_stamp div 100, time_stamp % 100)")
    )
    assert_rows(
        build_features(log_with_dates, profiles, pairs, folder), build_expected_rows()
    )


def test_resume_rebuilds_tables_after_input_is_overwritten(inputs, folder):
    log, profiles, pairs = inputs
    FeatureBuild.start(
        folder.save("log", log.filter("user_id = 1")), profiles, pairs, folder
    ).categories()
    assert_rows(
        build_features(folder.save("log", log), profiles, pairs, folder, resume=True),
        build_expected_rows(),
    )


def test_resume_rebuilds_all_tables_after_option_changes(spark, inputs, folder):
    build_features(*inputs, folder)
    spy_folder = SpyFolder(spark, folder.path)
    build_features(*inputs, spy_folder, purchases_only=True, resume=True)
    assert len(spy_folder.written) == 9
    assert_rows(
        read_features(folder),
        build_expected_rows(
            pair_click_days=[2, 1, 1, 1, 0, 1, 0], pair_favs=[0] * 7, pair_carts=[0] * 7
        ),
    )


@pytest.mark.parametrize(
    "stop_at, redone",
    [
        (
            feature_build.SELLER_PAIR_FEATURES,
            ["seller_pair_features", "user_features", "features"],
        ),
        (feature_build.USER_FEATURES, ["user_features", "features"]),
        (feature_build.FEATURE_TABLE, ["features"]),
    ],
)
def test_resume_rebuilds_only_incomplete_tables(spark, inputs, folder, stop_at, redone):
    with pytest.raises(SimulatedCrash):
        build_features(*inputs, SpyFolder(spark, folder.path, stop_at))
    with pytest.raises(FileNotFoundError):
        read_features(folder)
    spy_folder = SpyFolder(spark, folder.path)
    assert_rows(build_features(*inputs, spy_folder, resume=True), build_expected_rows())
    assert spy_folder.written == redone


def test_resume_ignores_stale_tables_from_before_the_failed_run(spark, inputs, folder):
    log, profiles, pairs = inputs
    build_features(log.filter("user_id = 1"), profiles, pairs, folder)
    with pytest.raises(SimulatedCrash):
        build_features(*inputs, SpyFolder(spark, folder.path, feature_build.PURCHASES))
    assert_rows(build_features(*inputs, folder, resume=True), build_expected_rows())


def test_resume_rebuilds_tables_after_filter_changes(inputs, folder):
    log, profiles, pairs = inputs
    FeatureBuild.start(log, profiles, pairs.filter("user_id = 1"), folder).categories()
    assert_rows(build_features(*inputs, folder, resume=True), build_expected_rows())


def test_seller_stage_is_marked_complete_before_user_stage_starts(
    inputs, folder, monkeypatch
):
    def crash_with_progress(build):
        raise SimulatedCrash(*sorted(folder.read_record("progress")["complete"]))

    monkeypatch.setattr(FeatureBuild, "users", crash_with_progress)
    with pytest.raises(
        SimulatedCrash,
        match="category_features.*imputed_demographics.*seller_features.*seller_pair_features",
    ):
        build_features(*inputs, folder)


def test_log_is_scanned_four_times_and_unrequested_pairs_are_filtered_before_shuffle(
    spark, inputs, folder
):
    spy_folder = SpyFolder(spark, folder.path)
    with settings(
        spark, LARGE_DATA_SETTINGS | {"spark.sql.maxMetadataStringLength": "500"}
    ):
        build_features(*inputs, spy_folder)
        plans = {name: get_physical_plan(df) for name, df in spy_folder.frames.items()}
    assert sum(plan.count("user_log.parquet") for plan in plans.values()) == 4
    plan_above_scan = plans[feature_build.SELLER_PAIR_FEATURES].split(
        "user_log.parquet"
    )[0]
    assert (
        "BroadcastHashJoin [_word"
        in plan_above_scan.rsplit("Exchange hashpartitioning", 1)[1]
    )


def test_refresh_does_not_rewrite_profiles_and_compacts_user_days(
    spark, inputs, folder
):
    _, profiles, pairs = inputs
    FeatureStore(folder).build(
        literal_table(spark, USER_LOG[::3], LOG_SCHEMA), profiles, pairs
    )
    store = FeatureStore(SpyFolder(spark, folder.path), max_parts=2)
    for batch_no in (1, 2):
        store.refresh(
            literal_table(
                spark, [(batch_no, *row) for row in USER_LOG[batch_no::3]], BATCH_SCHEMA
            )
        )
    assert_rows(store.read(), build_expected_rows())
    assert feature_build.RESOLVED_PROFILES not in store.folder.written
    user_days_df = latest_version(folder).read(USER_DAYS).select("user_id", "day_block")
    assert_rows(user_days_df, [(user, 1111 // 64) for user in range(1, 6)])


def test_refresh_appends_only_deltas_from_new_purchases(spark, inputs, folder):
    _, profiles, pairs = inputs
    log = [
        make_action(1, 10, 601),
        make_action(3, 10, 601),
        make_action(2, 20, 601),
        make_action(2, 20, 701),
    ]
    store = FeatureStore(folder / "store")
    store.build(literal_table(spark, log, LOG_SCHEMA), profiles, pairs)

    # A late-arriving purchase adds a repeat buyer, that user's next purchase does not, and a new user adds a buyer.
    deltas = {
        make_action(1, 10, 501): (1, 0, 1),
        make_action(1, 10, 901): (1, 0, 0),
        make_action(99, 10, 901): (1, 1, 0),
    }
    for batch_no, (purchase, delta) in enumerate(deltas.items(), 1):
        store.refresh(literal_table(spark, [(batch_no, *purchase)], BATCH_SCHEMA))
        get_table_folder = latest_version(store.folder).folder
        assert (
            spark.read.parquet(get_table_folder(feature_build.PURCHASES).path).count()
            == 1
        )
        seller_totals_df = spark.read.parquet(get_table_folder(TOTALS).path).filter(
            "grain = 'seller'"
        )
        assert_rows(
            seller_totals_df.select("seller_id", "sales", "buyers", "repeat_buyers"),
            [(10, *delta)],
        )
    full_log = literal_table(spark, [*log, *deltas], LOG_SCHEMA)
    assert_rows(
        store.read(), build_features(full_log, profiles, pairs, folder / "rebuilt")
    )


def test_refresh_is_atomic_and_idempotent(spark, inputs, folder):
    _, profiles, pairs = inputs
    batches_df = literal_table(
        spark,
        [(1 + index % 2, *row) for index, row in enumerate(USER_LOG[1::2])],
        BATCH_SCHEMA,
    )
    store = FeatureStore(folder)
    initial_rows = store.build(
        literal_table(spark, USER_LOG[::2], LOG_SCHEMA), profiles, pairs
    ).collect()

    with pytest.raises(SimulatedCrash):
        FeatureStore(
            SpyFolder(spark, folder.path, feature_build.USER_FEATURES)
        ).refresh(batches_df)
    assert_rows(store.read(), initial_rows)

    store.refresh(batches_df.filter("batch_no = 2"))
    assert_rows(store.refresh(batches_df), build_expected_rows())
    spy_folder = SpyFolder(spark, folder.path)
    assert_rows(FeatureStore(spy_folder).refresh(batches_df), build_expected_rows())
    assert (store.batches, spy_folder.written) == ({0, 1, 2}, [])


def test_rows_on_or_after_cutoff_set_labels_without_leaking_into_features(
    spark, inputs, folder
):
    log, profiles, _ = inputs
    modified_log = log.filter(col("time_stamp") < 1111).union(
        literal_table(spark, [make_action(2, 20, 1111)], LOG_SCHEMA)
    )
    baseline_df = build_features_at(log, profiles, 1111, folder / "actual")
    modified_df = build_features_at(modified_log, profiles, 1111, folder / "other")
    assert_rows(
        baseline_df.select(*PAIR_KEY, "label"), [(1, 10, 1), (2, 20, 0), (3, 10, 1)]
    )
    assert_rows(
        modified_df.select(*PAIR_KEY, "label"), [(1, 10, 0), (2, 20, 1), (3, 10, 0)]
    )
    assert_rows(
        baseline_df.select(*PAIR_KEY, *FEATURES),
        modified_df.select(*PAIR_KEY, *FEATURES),
    )
