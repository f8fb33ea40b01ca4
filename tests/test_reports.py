"""Tests for the loyalty and consistency reports, using a small log with hand-computed results."""

import pytest

from secondsale.reports import queries
from secondsale.schema import CART, CLICK, FAVOURITE
from tests.building import make_action, write_marketplace
from tests.comparing import assert_rows

USER_LOG = [
    # User 1 is a repeat buyer at seller 10, and adds a favourite between the two purchase days.
    make_action(1, 10, 501, CLICK),
    make_action(1, 10, 501),
    make_action(1, 10, 502, FAVOURITE),
    make_action(1, 10, 1111),
    # User 2 makes a repeat purchase in category 1, but from another seller who lists the same item.
    make_action(2, 10, 520),
    make_action(2, 20, 1111),
    make_action(2, 20, 1111),
    # User 3 is a new buyer on the peak day, and buys an item listed in two categories.
    make_action(3, 10, 1111, item=2),
    make_action(3, 10, 1111, item=2, category=2),
    make_action(4, 10, 601, CLICK),
    make_action(4, 30, 601, CART, item=3, category=3),
]
PROFILES = [(1, 3, 1), (1, 4, None), (3, None, None), (9, 5, 0)]
TRAIN_PAIRS = [(1, 10, 1), (3, 10, 0), (3, 10, 1), (4, 30, 0), (9, 10, 0)]
TEST_PAIRS = [(1, 10, None), (2, 20, "a"), (2, 20, "b"), (4, 10, None)]

EXPECTED_RESULTS = {
    queries.top_sellers_by_repeat_buyers: [(1, 10, 3, 1, 1 / 3), (2, 20, 1, 0, 0.0)],
    queries.top_items_per_category: [
        (1, 1, 10, 1, 3, 1, 1 / 2),
        (1, 2, 20, 1, 2, 0, 1 / 3),
        (1, 3, 10, 2, 1, 0, 1 / 6),
        (2, 1, 10, 2, 1, 0, 1.0),
    ],
    queries.category_seller_loyalty: [(1, 3, 2, 1, 1, 1 / 2), (2, 1, 0, 0, 0, None)],
    queries.seller_action_conversion: [
        (10, CLICK, 2, 1, 1, 1 / 2),
        (10, FAVOURITE, 1, 1, 0, 1.0),
        (30, CART, 1, 0, 0, 0.0),
    ],
    queries.peak_day_new_buyers: [
        (10, 1111, 2, 1, 1, 1, 1.0),
        (20, 1111, 1, 1, 0, 0, None),
    ],
    queries.seller_cohort_retention: [
        (10, 5, 5, 2, 2, 1.0),
        (10, 5, 11, 2, 1, 1 / 2),
        (10, 11, 11, 1, 1, 1.0),
        (20, 11, 11, 1, 1, 1.0),
    ],
    queries.repeat_rate_by_demographics: [
        (3, 1, False, 1, 1, 1, 1.0),
        (3, 1, True, 2, 1, 1, 1 / 2),
        (None, None, False, 2, 2, 0, 0.0),
    ],
    queries.input_consistency_report: [
        ("item_in_several_categories", 1),
        ("item_at_several_sellers", 1),
        ("user_without_profile", 2),
        ("profile_conflict", 1),
        ("train_pair_repeated", 1),
        ("test_pair_repeated", 1),
        ("train_label_conflict", 1),
        ("pair_in_train_and_test", 1),
        ("train_pair_without_purchase", 2),
        ("test_pair_without_purchase", 1),
    ],
}


@pytest.mark.parametrize("report", EXPECTED_RESULTS)
def test_report_matches_expected_results(spark, tmp_path, report):
    tables = {
        "user_log": USER_LOG,
        "user_info": PROFILES,
        "train_pairs": TRAIN_PAIRS,
        "test_pairs": TEST_PAIRS,
    }
    assert_rows(
        report(spark, write_marketplace(tmp_path, **tables)), EXPECTED_RESULTS[report]
    )
