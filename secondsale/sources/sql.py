"""DuckDB reference SQL for testing line validation and log splitting."""


def validated_lines_sql(
    table: str,
    digit_limits: list[int],
    required_positions: str,
    bad_code_condition: str,
) -> str:
    """Build a subquery that skips headers and empty lines and adds trimmed ``fields``, ``numbers`` and any rejection ``reason``."""
    return f"""(
    WITH split AS (
        SELECT *, [
            trim(CASE WHEN length(f) > 1 AND f LIKE '"%"' THEN f[2:-2] ELSE f END, ' ') FOR f IN string_split(line, ',')
        ] AS fields
        FROM {table} WHERE line_no <> 1 AND line <> ''),
    parsed AS (SELECT *, [try_cast(split_part(f, '.', 1) AS BIGINT) FOR f IN fields] AS numbers FROM split)
    SELECT *, CASE
        WHEN len(fields) <> {len(digit_limits)} THEN 'field_count'
        WHEN list_contains(list_select(fields, {required_positions}), '') THEN 'missing_value'
        WHEN NOT ({" AND ".join(_is_number_or_empty(position, limit) for position, limit in enumerate(digit_limits, start=1))})
            THEN 'not_a_number'
        WHEN {bad_code_condition} THEN 'bad_code' END AS reason
    FROM parsed)"""


def _is_number_or_empty(position: int, max_digits: int) -> str:
    return f"regexp_full_match(fields[{position}], '([0-9]{{1,{max_digits}}}([.]0)?)?')"


VALIDATED_LOG_LINES = validated_lines_sql(
    "log_lines", [18, 18, 18, 18, 18, 9, 9], "[1, 2, 3, 4, 6, 7]", "numbers[7] > 3"
)
VALIDATED_PROFILE_LINES = validated_lines_sql(
    "profile_lines", [18, 9, 9], "[1]", "false"
)
VALIDATED_PAIR_LINES = validated_lines_sql(
    "pair_lines",
    [18, 18, 9],
    "if(file_kind = 'train', [1, 2, 3], [1, 2])",
    "if(file_kind = 'train', numbers[3] > 1, fields[3] <> '')",
)

REJECTED_INPUT_LINES = " UNION ALL ".join(
    f"SELECT '{origin}' AS origin, file_id, line_no, reason, line FROM {subquery} WHERE reason IS NOT NULL"
    for origin, subquery in (
        ("log", VALIDATED_LOG_LINES),
        ("profile", VALIDATED_PROFILE_LINES),
        ("pair", VALIDATED_PAIR_LINES),
    )
)

LOG_COUNTS_BY_KEY = " UNION ALL ".join(f"""
    SELECT '{key}' AS split_key, {key} AS key_value, count(*) AS n_rows,
        count(DISTINCT (user_id, item_id, cat_id, seller_id, brand_id, time_stamp, action_type)) AS n_distinct_rows,
        count(*) FILTER (action_type = 2) AS n_purchases, count(*) FILTER (brand_id IS NULL) AS n_null_brands
    FROM user_log GROUP BY {key}""" for key in ("user_id", "cat_id", "seller_id"))

_SLICES = {
    "user": "user_id",
    "category": "cat_id",
    "seller": "seller_id",
    "pair": "user_id, seller_id",
}

BUSIEST_KEY_SLICES = " UNION ALL ".join(
    f"""
    SELECT '{slice_name}' AS slice_name, user_log.* FROM user_log
    SEMI JOIN (SELECT {keys} FROM user_log GROUP BY ALL ORDER BY count(*) DESC, {keys} LIMIT 1) USING ({keys})"""
    for slice_name, keys in _SLICES.items()
)
