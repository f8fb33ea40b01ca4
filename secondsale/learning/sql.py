"""DuckDB SQL reference implementations of fold assignment, feature selection and scaling, used by the tests."""

from secondsale.features.sql import TRAIN_FEATURE_TABLE, TRAIN_TEST_FEATURE_TABLE
from secondsale.schema import FEATURES


def unpivot_features_sql(features_sql: str) -> str:
    """Build SQL that unpivots features into ``slot``, ``feature``, ``raw`` (nullable) and ``value`` (nulls as 0)."""
    return f"""(
    SELECT *, coalesce(raw, 0) AS value FROM (
        SELECT * EXCLUDE ({", ".join(FEATURES)}),
            unnest(range({len(FEATURES)}))::INT AS slot,
            unnest({FEATURES}) AS feature,
            unnest([{", ".join(f"{name}::DOUBLE" for name in FEATURES)}]) AS raw
        FROM ({features_sql})))"""


def _ranked_chi2_sql(relation: str, group_key: str = "0") -> str:
    return f"""(
    WITH observed AS (
        SELECT {group_key} AS grouped, slot, feature, label, fsum(value) AS amount, count(*) AS n
        FROM {relation} GROUP BY ALL),
    compared AS (
        SELECT *, sum(amount) OVER feature * n / sum(n) OVER feature AS expected
        FROM observed WINDOW feature AS (PARTITION BY grouped, slot)),
    scored AS (
        SELECT grouped, slot, feature,
            sum(amount * (1 - label)) AS sum_label_0, sum(amount * label) AS sum_label_1,
            sum((amount - expected) ** 2 / nullif(expected, 0)) AS chi2
        FROM compared GROUP BY ALL)
    SELECT *, row_number() OVER (PARTITION BY grouped ORDER BY chi2 DESC NULLS LAST, slot DESC)::INT AS chi2_rank
    FROM scored)"""


def _best_features_sql(relation: str) -> str:
    return f"""
    SELECT slot, feature, chi2, chi2_rank, (row_number() OVER (ORDER BY slot) - 1)::INT AS new_slot
    FROM {_ranked_chi2_sql(relation)} WHERE chi2_rank <= 23"""


STRATIFIED_FOLDS = """
    SELECT *, (ntile(5) OVER (PARTITION BY label ORDER BY user_id, seller_id) - 1)::INT AS fold FROM train_pairs"""

TRAINING_VALUES = unpivot_features_sql(TRAIN_FEATURE_TABLE)

FEATURE_VECTORS = f"SELECT user_id, seller_id, label, slot, value AS feature_value FROM {TRAINING_VALUES}"

CHI2_FEATURE_SCORES = f"SELECT slot, feature, sum_label_0, sum_label_1, chi2 FROM {_ranked_chi2_sql(TRAINING_VALUES)}"

BEST_FEATURES = _best_features_sql(TRAINING_VALUES)

FEATURE_SELECTION_PER_FOLD = f"""
    WITH everything AS MATERIALIZED (FROM {TRAINING_VALUES}),
    folded AS (
        SELECT *, unnest(list_filter(range(5), lambda other: other <> fold))::INT AS left_out
        FROM ({STRATIFIED_FOLDS}) JOIN (SELECT DISTINCT * EXCLUDE (label) FROM everything) USING (user_id, seller_id))
    SELECT grouped AS fold, slot, feature, chi2, chi2_rank <= 23 AS selected,
        slot IN (SELECT slot FROM ({_best_features_sql("everything")})) AS selected_overall
    FROM {_ranked_chi2_sql("folded", "left_out")}"""

STANDARDIZED_FEATURES = "SELECT user_id, seller_id, label, {} FROM ({})".format(
    ", ".join(
        f"""if(min({value}) OVER () = max({value}) OVER (), 0,
        ({value} - avg({value}) OVER ()) / stddev_pop({value}) OVER ()) AS {name}"""
        for name, value in ((name, f"coalesce({name}, 0)") for name in FEATURES)
    ),
    TRAIN_FEATURE_TABLE,
)

PREPROCESSED_TEST_FEATURES = f"""
    WITH everything AS MATERIALIZED (FROM {unpivot_features_sql(TRAIN_TEST_FEATURE_TABLE)}),
    training AS (FROM everything WHERE pair_set = 'train'),
    moments AS (
        SELECT slot, avg(value) AS mean, if(min(value) = max(value), 1, stddev_pop(value)) AS deviation
        FROM training GROUP BY ALL)
    SELECT user_id, seller_id, slot, new_slot, (value - mean) / deviation AS scaled_value
    FROM everything JOIN ({_best_features_sql("training")}) USING (slot) JOIN moments USING (slot)
    WHERE pair_set = 'test'"""
