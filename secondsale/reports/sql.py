"""DuckDB SQL reference implementations of the reports, used in tests. Audience counts are exact."""

from secondsale.features.sql import RESOLVED_PROFILES, SELLER_STATS, USER_FEATURE_TABLE

_BUYS = "(FROM user_log WHERE action_type = 2)"
_PAIRS = "SELECT user_id, seller_id FROM"

_VIOLATION_QUERIES = {
    "item_in_several_categories": "SELECT item_id FROM user_log GROUP BY ALL HAVING count(DISTINCT cat_id) > 1",
    "item_at_several_sellers": "SELECT item_id FROM user_log GROUP BY ALL HAVING count(DISTINCT seller_id) > 1",
    "user_without_profile": "SELECT user_id FROM user_log EXCEPT SELECT user_id FROM user_info",
    "profile_conflict": """
        SELECT user_id FROM user_info GROUP BY ALL
        HAVING count(DISTINCT age_range) > 1 OR count(DISTINCT gender) > 1""",
    "train_pair_repeated": f"{_PAIRS} train_pairs GROUP BY ALL HAVING count(*) > 1",
    "test_pair_repeated": f"{_PAIRS} test_pairs GROUP BY ALL HAVING count(*) > 1",
    "train_label_conflict": f"{_PAIRS} train_pairs GROUP BY ALL HAVING count(DISTINCT label) > 1",
    "pair_in_train_and_test": f"{_PAIRS} train_pairs INTERSECT {_PAIRS} test_pairs",
    "train_pair_without_purchase": f"{_PAIRS} train_pairs EXCEPT {_PAIRS} {_BUYS}",
    "test_pair_without_purchase": f"{_PAIRS} test_pairs EXCEPT {_PAIRS} {_BUYS}",
}

INPUT_CONSISTENCY_REPORT = " UNION ALL ".join(
    f"SELECT '{name}' AS check_name, count(*) AS n_found FROM ({query})"
    for name, query in _VIOLATION_QUERIES.items()
)

TOP_SELLERS_BY_REPEAT_BUYERS = f"""
    SELECT row_number() OVER (ORDER BY seller_repeat_buyers DESC, seller_id)::INT AS place,
        seller_id, seller_buyers, seller_repeat_buyers, seller_repeat_buyers / seller_buyers AS repeat_rate
    FROM ({SELLER_STATS}) WHERE seller_buyers > 0 QUALIFY place <= 100"""

TOP_ITEMS_PER_CATEGORY = f"""
    WITH by_buyer AS (
        SELECT cat_id, seller_id, item_id, user_id, count(*) AS n, count(DISTINCT time_stamp) AS days
        FROM {_BUYS} GROUP BY ALL),
    listings AS (
        SELECT cat_id, seller_id, item_id,
            sum(n)::BIGINT AS item_sales, count(*) FILTER (days > 1) AS item_repeat_buyers
        FROM by_buyer GROUP BY ALL)
    SELECT cat_id, row_number() OVER (PARTITION BY cat_id ORDER BY item_sales DESC, seller_id, item_id)::INT AS place,
        seller_id, item_id, item_sales, item_repeat_buyers,
        item_sales / sum(item_sales) OVER (PARTITION BY cat_id) AS category_share
    FROM listings QUALIFY place <= 10"""

CATEGORY_SELLER_LOYALTY = f"""
    WITH days AS (
        SELECT cat_id, user_id,
            count(DISTINCT time_stamp) OVER (PARTITION BY cat_id, user_id) AS in_category,
            count(DISTINCT time_stamp) OVER (PARTITION BY cat_id, user_id, seller_id) AS at_seller
        FROM {_BUYS})
    SELECT cat_id, count(DISTINCT user_id) AS buyers,
        count(DISTINCT user_id) FILTER (in_category > 1) AS repeat_buyers,
        count(DISTINCT user_id) FILTER (at_seller > 1) AS loyal_buyers,
        repeat_buyers - loyal_buyers AS switching_buyers, loyal_buyers / nullif(repeat_buyers, 0) AS loyalty_rate
    FROM days GROUP BY cat_id"""

SELLER_ACTION_CONVERSION = f"""
    WITH leads AS (
        SELECT user_id, seller_id, action_type, min(time_stamp) AS first_day
        FROM user_log WHERE action_type IN (0, 1, 3) GROUP BY ALL),
    outcomes AS (
        SELECT user_id, seller_id, leads.action_type,
            count(DISTINCT time_stamp) FILTER (time_stamp >= first_day) AS days
        FROM leads LEFT JOIN {_BUYS} USING (user_id, seller_id) GROUP BY ALL)
    SELECT seller_id, action_type, count(*) AS n_users, count(*) FILTER (days > 0) AS n_buyers,
        count(*) FILTER (days > 1) AS n_repeat_buyers, n_buyers / n_users AS conversion_rate
    FROM outcomes GROUP BY seller_id, action_type"""

PEAK_DAY_NEW_BUYERS = f"""
    WITH dated AS (
        SELECT *, (SELECT time_stamp FROM {_BUYS} GROUP BY ALL ORDER BY count(*) DESC, time_stamp LIMIT 1) AS peak_day
        FROM {_BUYS}),
    on_peak AS (
        SELECT user_id, seller_id, peak_day, NOT bool_or(time_stamp < peak_day) AS is_new
        FROM dated GROUP BY ALL HAVING bool_or(time_stamp = peak_day))
    SELECT seller_id, peak_day, count(DISTINCT user_id) AS buyers,
        count(DISTINCT user_id) FILTER (is_new) AS new_buyers,
        count(DISTINCT user_id) FILTER (is_new AND label IS NOT NULL) AS labelled,
        count(DISTINCT user_id) FILTER (is_new AND label = 1) AS returned,
        returned / nullif(labelled, 0) AS return_rate
    FROM on_peak LEFT JOIN train_pairs USING (user_id, seller_id) GROUP BY seller_id, peak_day"""

SELLER_COHORT_RETENTION = f"""
    WITH dated AS (
        SELECT user_id, seller_id, time_stamp // 100 AS purchase_month,
            min(time_stamp // 100) OVER (PARTITION BY user_id, seller_id) AS cohort_month
        FROM {_BUYS})
    SELECT seller_id, cohort_month, purchase_month, cohort_size, active_buyers, active_buyers / cohort_size AS retention
    FROM (SELECT seller_id, cohort_month, count(DISTINCT user_id) AS cohort_size FROM dated GROUP BY ALL)
    JOIN (
        SELECT seller_id, cohort_month, purchase_month, count(DISTINCT user_id) AS active_buyers FROM dated GROUP BY ALL
    ) USING (seller_id, cohort_month)"""

REPEAT_RATE_BY_DEMOGRAPHICS = f"""
    SELECT user_age_range, user_gender,
        (user_age_range IS NOT NULL AND age_range IS NULL) OR (user_gender IS NOT NULL AND gender IS NULL) AS imputed,
        count(*) AS n_rows, count(DISTINCT user_id) AS n_users, sum(label)::BIGINT AS n_returned,
        avg(label) AS return_rate
    FROM train_pairs
    LEFT JOIN ({USER_FEATURE_TABLE}) USING (user_id)
    LEFT JOIN ({RESOLVED_PROFILES}) USING (user_id)
    GROUP BY ALL"""

EXACT_SELLER_AUDIENCE = """
    SELECT seller_id, count(*) FILTER (action_type = 2) AS seller_sales, count(DISTINCT user_id) AS visitors,
        count(DISTINCT user_id) FILTER (action_type = 2) AS buyers
    FROM user_log GROUP BY ALL"""

EXACT_CATEGORY_REACH = """
    SELECT cat_id, period, count(*) AS n_rows, count(DISTINCT user_id) AS users, count(DISTINCT seller_id) AS sellers
    FROM (
        SELECT *, unnest([(time_stamp // 100)::VARCHAR, 'all']) AS period
        FROM (FROM user_log UNION ALL BY NAME FROM log_batches))
    GROUP BY ALL"""
