"""DuckDB reference queries for the feature tables, used in tests to validate the Spark jobs.

SQL fragments read from ``log``, ``profiles`` and ``pairs``; ``over`` defines these as CTEs over the source tables.
"""

from secondsale.schema import SELLER_PAIR_FEATURES, USER_COUNTS


def over(
    fragment: str,
    log: str = "user_log",
    profiles: str = "user_info",
    pairs: str = "train_pairs",
) -> str:
    return f"""
    WITH log AS (FROM {log}),
    profiles AS (FROM {profiles}),
    pairs AS (FROM {pairs}),
    buys AS (FROM log WHERE action_type = 2),
    candidate_buys AS (FROM buys SEMI JOIN pairs USING (user_id, seller_id))
    FROM ({fragment})"""


def _mode_sql(table: str, key: str, column: str) -> str:
    return f"""(
    SELECT {key}, {column} FROM {table} WHERE {column} IS NOT NULL GROUP BY {key}, {column}
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY count(*) DESC, {column}) = 1)"""


_CATEGORY_STATS = """
    SELECT cat_id, cat_sellers, cat_repeat_buyers, cat_sales
    FROM (SELECT cat_id, count(DISTINCT seller_id) AS cat_sellers FROM log GROUP BY ALL)
    JOIN (SELECT cat_id, count(*) AS cat_sales FROM buys GROUP BY ALL) USING (cat_id)
    JOIN (
        SELECT cat_id, count(*) FILTER (days > 1) AS cat_repeat_buyers
        FROM (SELECT cat_id, user_id, count(DISTINCT time_stamp) AS days FROM buys GROUP BY ALL)
        GROUP BY ALL) USING (cat_id)"""

PAIR_ACTIVITY_FRAGMENT = """
    SELECT user_id, seller_id,
        count(*) FILTER (action_type = 0) AS pair_clicks,
        count(*) FILTER (action_type = 1) AS pair_carts,
        count(*) FILTER (action_type = 2) AS pair_buys,
        count(*) FILTER (action_type = 3) AS pair_favs,
        count(DISTINCT time_stamp) FILTER (action_type = 0) AS pair_click_days,
        count(DISTINCT time_stamp) FILTER (action_type = 2) AS pair_buy_days
    FROM log GROUP BY ALL"""

_SELLER_STATS = f"""
    SELECT seller_id,
        sum(pair_buys)::BIGINT AS seller_sales,
        count(*) FILTER (pair_buys > 0) AS seller_buyers,
        count(*) FILTER (pair_buy_days > 1) AS seller_repeat_buyers,
        sum(pair_favs)::BIGINT AS seller_favs,
        sum(pair_carts)::BIGINT AS seller_carts
    FROM ({PAIR_ACTIVITY_FRAGMENT}) GROUP BY ALL"""

_RESOLVED_PROFILES = f"""
    FROM (SELECT DISTINCT user_id FROM profiles)
    LEFT JOIN {_mode_sql("profiles", "user_id", "age_range")} USING (user_id)
    LEFT JOIN {_mode_sql("profiles", "user_id", "gender")} USING (user_id)"""

_SELLER_DEMOGRAPHICS = f"""
    WITH votes AS (FROM buys LEFT JOIN ({_RESOLVED_PROFILES}) USING (user_id))
    SELECT seller_id, age_range AS seller_mode_age_range, gender AS seller_mode_gender
    FROM (SELECT DISTINCT seller_id FROM buys)
    LEFT JOIN {_mode_sql("votes", "seller_id", "age_range")} USING (seller_id)
    LEFT JOIN {_mode_sql("votes", "seller_id", "gender")} USING (seller_id)"""

_IMPUTED_DEMOGRAPHICS = f"""
    SELECT user_id, seller_id,
        coalesce(age_range, seller_mode_age_range) AS age_range, coalesce(gender, seller_mode_gender) AS gender
    FROM candidate_buys
    LEFT JOIN ({_RESOLVED_PROFILES}) USING (user_id)
    LEFT JOIN ({_SELLER_DEMOGRAPHICS}) USING (seller_id)"""

_SELLER_ITEM_STATS = """
    WITH by_buyer AS (
        SELECT seller_id, item_id, user_id, count(*) AS n, count(DISTINCT time_stamp) AS days
        FROM candidate_buys GROUP BY ALL),
    by_item AS (
        SELECT seller_id, item_id, sum(n)::BIGINT AS sales, count(*) FILTER (days > 1) AS repeats
        FROM by_buyer GROUP BY ALL)
    SELECT seller_id,
        max(sales) AS item_sales_max, min(sales) AS item_sales_min, avg(sales) AS item_sales_mean,
        max(repeats) AS item_repeat_max, min(repeats) AS item_repeat_min, avg(repeats) AS item_repeat_mean
    FROM by_item GROUP BY ALL"""

_CATEGORY_FEATURES = f"""
    SELECT cat_id, seller_id, item_id, item_cand_sales, item_cand_sales / cat_sales AS item_share,
        cat_sellers, cat_repeat_buyers, cat_sales
    FROM (SELECT cat_id, seller_id, item_id, count(*) AS item_cand_sales FROM candidate_buys GROUP BY ALL)
    JOIN ({_CATEGORY_STATS}) USING (cat_id)"""

_PAIR_CATEGORY_STATS = f"""
    SELECT user_id, seller_id,
        max(item_share) AS share_max, min(item_share) AS share_min, avg(item_share) AS share_mean,
        max(cat_sellers) AS cat_sellers_max, max(cat_repeat_buyers) AS cat_repeat_buyers_max,
        max(cat_sales) AS cat_sales_max
    FROM (SELECT DISTINCT user_id, seller_id, item_id, cat_id FROM candidate_buys)
    JOIN ({_CATEGORY_FEATURES}) USING (cat_id, seller_id, item_id)
    GROUP BY ALL"""

_SELLER_PAIR_FEATURES = f"""
    SELECT user_id, seller_id,
        coalesce(seller_sales, 0) AS seller_sales, coalesce(seller_buyers, 0) AS seller_buyers,
        coalesce(seller_repeat_buyers, 0) AS seller_repeat_buyers,
        coalesce(seller_favs, 0) AS seller_favs, coalesce(seller_carts, 0) AS seller_carts,
        seller_mode_age_range, seller_mode_gender,
        coalesce(pair_click_days, 0) AS pair_click_days, coalesce(pair_favs, 0) AS pair_favs,
        coalesce(pair_carts, 0) AS pair_carts, coalesce(pair_buys, 0) AS pair_buys,
        item_sales_max, item_sales_min, item_sales_mean, item_repeat_max, item_repeat_min, item_repeat_mean,
        share_max, share_min, share_mean, cat_sellers_max, cat_repeat_buyers_max, cat_sales_max
    FROM (SELECT DISTINCT user_id, seller_id FROM pairs)
    LEFT JOIN ({_SELLER_STATS}) USING (seller_id)
    LEFT JOIN ({_SELLER_DEMOGRAPHICS}) USING (seller_id)
    LEFT JOIN ({_SELLER_ITEM_STATS}) USING (seller_id)
    LEFT JOIN ({PAIR_ACTIVITY_FRAGMENT}) USING (user_id, seller_id)
    LEFT JOIN ({_PAIR_CATEGORY_STATS}) USING (user_id, seller_id)"""

_USER_ACTIVITY = f"""
    FROM (
        SELECT user_id,
            count(DISTINCT time_stamp) FILTER (action_type = 2) AS user_buy_days,
            count(DISTINCT time_stamp) FILTER (action_type = 0) AS user_click_days,
            count(*) FILTER (action_type = 0) AS user_clicks,
            count(*) FILTER (action_type = 1) AS user_carts,
            count(*) FILTER (action_type = 2) AS user_buys,
            count(*) FILTER (action_type = 3) AS user_favs
        FROM log GROUP BY ALL)
    JOIN (
        SELECT user_id, count(*) FILTER (pair_buy_days > 1) AS user_repeat_sellers
        FROM ({PAIR_ACTIVITY_FRAGMENT}) GROUP BY ALL) USING (user_id)"""

_USER_FEATURES = f"""
    WITH imputed AS ({_IMPUTED_DEMOGRAPHICS})
    SELECT user_id, {", ".join(USER_COUNTS)},
        coalesce(ages.age_range, stated.age_range) AS user_age_range,
        coalesce(genders.gender, stated.gender) AS user_gender,
        user_clicks
    FROM ({_USER_ACTIVITY})
    LEFT JOIN {_mode_sql("imputed", "user_id", "age_range")} AS ages USING (user_id)
    LEFT JOIN {_mode_sql("imputed", "user_id", "gender")} AS genders USING (user_id)
    LEFT JOIN ({_RESOLVED_PROFILES}) AS stated USING (user_id)"""

FEATURES_FRAGMENT = f"""
    SELECT pairs.*, {", ".join(f"coalesce({name}, 0) AS {name}" for name in USER_COUNTS)},
        user_age_range, user_gender, {", ".join(SELLER_PAIR_FEATURES)}
    FROM pairs
    LEFT JOIN ({_USER_FEATURES}) USING (user_id)
    LEFT JOIN ({_SELLER_PAIR_FEATURES}) USING (user_id, seller_id)"""

CATEGORY_STATS = over(_CATEGORY_STATS)
SELLER_STATS = over(_SELLER_STATS)
PAIR_ACTIVITY = over(PAIR_ACTIVITY_FRAGMENT)
CANDIDATE_PURCHASES = over("FROM candidate_buys")
RESOLVED_PROFILES = over(_RESOLVED_PROFILES)
SELLER_DEMOGRAPHICS = over(_SELLER_DEMOGRAPHICS)
IMPUTED_DEMOGRAPHICS = over(_IMPUTED_DEMOGRAPHICS)
SELLER_ITEM_STATS = over(_SELLER_ITEM_STATS)
PAIR_CATEGORY_STATS = over(_PAIR_CATEGORY_STATS)
CATEGORY_FEATURE_TABLE = over(_CATEGORY_FEATURES)
SELLER_PAIR_FEATURE_TABLE = over(_SELLER_PAIR_FEATURES)
USER_FEATURE_TABLE = over(_USER_FEATURES)
TRAIN_FEATURE_TABLE = over(FEATURES_FRAGMENT)

_TRAIN_TEST_PAIRS = """(
    SELECT 'train' AS pair_set, user_id, seller_id, label FROM train_pairs
    UNION ALL SELECT 'test', user_id, seller_id, NULL FROM test_pairs)"""

TRAIN_TEST_FEATURE_TABLE = over(FEATURES_FRAGMENT, pairs=_TRAIN_TEST_PAIRS)

PURCHASE_ONLY_FEATURE_TABLE = over(
    f"""
    SELECT features.* REPLACE (
        coalesce(pair_buy_days, 0) AS pair_click_days, 0::BIGINT AS pair_favs, 0::BIGINT AS pair_carts)
    FROM ({FEATURES_FRAGMENT}) AS features
    LEFT JOIN (SELECT user_id, seller_id, pair_buy_days FROM ({PAIR_ACTIVITY_FRAGMENT})) USING (user_id, seller_id)"""
)

REFRESHED_FEATURE_TABLE = over(
    FEATURES_FRAGMENT, log="(FROM user_log UNION ALL BY NAME FROM log_batches)"
)

REFRESHED_TEST_FEATURES = over(
    f"SELECT DISTINCT * EXCLUDE (pair_set, label) FROM ({FEATURES_FRAGMENT}) WHERE pair_set = 'test'",
    log="(FROM user_log UNION ALL BY NAME FROM log_batches)",
    pairs=_TRAIN_TEST_PAIRS,
)

PAIRS_LABELLED_AT_CUTOFF = """
    SELECT user_id, seller_id, bool_or(time_stamp >= 1001)::INT AS label
    FROM user_log WHERE action_type = 2 GROUP BY ALL HAVING bool_or(time_stamp < 1001)"""

FEATURE_TABLE_AT_CUTOFF = over(
    FEATURES_FRAGMENT,
    log="user_log WHERE time_stamp < 1001",
    pairs=f"({PAIRS_LABELLED_AT_CUTOFF})",
)
