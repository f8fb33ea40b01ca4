"""DuckDB SQL reference implementations of the exact evaluation queries, used by the tests."""

from secondsale.features.sql import (
    PAIR_ACTIVITY,
    SELLER_STATS,
    TRAIN_FEATURE_TABLE,
    TRAIN_TEST_FEATURE_TABLE,
)
from secondsale.learning.sql import (
    STRATIFIED_FOLDS,
    TRAINING_VALUES,
    unpivot_features_sql,
)


def _with_baselines(pairs: str) -> str:
    return f"""(
    SELECT scored.*,
        coalesce(pair_buys / (pair_buys + 2), 0) AS a,
        coalesce(seller_repeat_buyers / nullif(seller_buyers, 0), 0) AS b,
        (a + b) / 2 AS score
    FROM {pairs} AS scored
    LEFT JOIN ({PAIR_ACTIVITY}) USING (user_id, seller_id)
    LEFT JOIN ({SELLER_STATS}) USING (seller_id))"""


def _auc_sql(relation: str, group_cols: str, score_expr: str = "score") -> str:
    """Build SQL that computes AUC with the rank-sum formula, assigning tied rows their mean rank."""
    return f"""(
    SELECT {group_cols}, count(*) FILTER (label = 1) AS n_pos, count(*) FILTER (label = 0) AS n_neg,
        (sum(mean_rank * label) - n_pos * (n_pos + 1) / 2) / nullif(n_pos * n_neg, 0) AS auc
    FROM (
        SELECT *, rank() OVER (PARTITION BY {group_cols} ORDER BY {score_expr})
            + (count(*) OVER (PARTITION BY {group_cols}, {score_expr}) - 1) / 2 AS mean_rank
        FROM {relation})
    GROUP BY {group_cols})"""


SCORED_FOLDS = _with_baselines(f"({STRATIFIED_FOLDS})")

_SCORES_BY_MODEL = f"(SELECT fold, label, unnest(['a', 'b']) AS model, unnest([a, b]) AS score FROM {SCORED_FOLDS})"

ROC_CURVE_BY_FOLD = f"""
    WITH points AS (
        SELECT DISTINCT model, fold, dense_rank() OVER down AS point_no, score AS threshold,
            sum(1 - label) OVER down / nullif(sum(1 - label) OVER whole, 0) AS fpr,
            sum(label) OVER down / nullif(sum(label) OVER whole, 0) AS tpr
        FROM {_SCORES_BY_MODEL}
        WINDOW whole AS (PARTITION BY model, fold), down AS (PARTITION BY model, fold ORDER BY score DESC))
    FROM points UNION ALL SELECT model, fold, 0, NULL, 0 * fpr, 0 * tpr FROM points WHERE point_no = 1"""

AUC_BY_FOLD = f"FROM {_auc_sql(_SCORES_BY_MODEL, 'model, fold')}"

BLEND_AUC_BY_FOLD = f"""
    FROM (SELECT fold, count(*) AS n_rows, avg(score) AS mean_score FROM {SCORED_FOLDS} GROUP BY ALL)
    JOIN (SELECT fold, auc FROM {_auc_sql(SCORED_FOLDS, "fold")}) USING (fold)
    JOIN (SELECT fold, max(auc) AS best_single_auc FROM ({AUC_BY_FOLD}) GROUP BY ALL) USING (fold)"""

TRAINING_CONFUSION_COUNTS = f"""
    SELECT model, left_out AS fold,
        count(*) FILTER (own <> left_out AND label = 0 AND score <= 0.5) AS tn,
        count(*) FILTER (own <> left_out AND label = 0 AND score > 0.5) AS fp,
        count(*) FILTER (own <> left_out AND label = 1 AND score <= 0.5) AS fn,
        count(*) FILTER (own <> left_out AND label = 1 AND score > 0.5) AS tp
    FROM (SELECT model, label, score, fold AS own, unnest(range(5))::INT AS left_out FROM {_SCORES_BY_MODEL})
    GROUP BY ALL"""

DECISION_THRESHOLD_SWEEP = f"""
    WITH points AS (
        SELECT DISTINCT dense_rank() OVER down AS point_no, score AS threshold,
            sum(label) OVER down::BIGINT AS tp, sum(1 - label) OVER down::BIGINT AS fp,
            (sum(label) OVER () - sum(label) OVER down)::BIGINT AS fn
        FROM {_with_baselines("train_pairs")} WINDOW down AS (ORDER BY score DESC)),
    rates AS (
        SELECT *, tp / (tp + fp) AS "precision", tp / nullif(tp + fn, 0) AS recall, 2 * tp / (2 * tp + fp + fn) AS f1
        FROM points)
    SELECT *, row_number() OVER (ORDER BY f1 DESC, threshold DESC) = 1 AS is_best FROM rates"""

SCORE_LIFT_DECILES = f"""
    WITH deciles AS (
        SELECT decile, count(*) AS n_rows, sum(label)::BIGINT AS n_pos, avg(score) AS mean_score
        FROM (
            SELECT *, ntile(10) OVER (ORDER BY score DESC, user_id, seller_id, label)::INT AS decile
            FROM {_with_baselines("train_pairs")})
        GROUP BY ALL)
    SELECT *, (n_pos / n_rows) / (nullif(sum(n_pos) OVER (), 0) / sum(n_rows) OVER ()) AS lift,
        sum(n_pos) OVER (ORDER BY decile) / nullif(sum(n_pos) OVER (), 0) AS captured
    FROM deciles"""

AUC_BY_SELLER = f"FROM {_auc_sql(_with_baselines('train_pairs'), 'seller_id', 'a')}"

BASELINE_PREDICTIONS = f"""
    SELECT user_id, seller_id, remark, score, (score > 0.5)::INT AS label FROM {_with_baselines("test_pairs")}"""

SINGLE_FEATURE_AUC = f"""
    WITH everything AS MATERIALIZED (FROM {TRAINING_VALUES})
    FROM (SELECT slot, feature, count(*) FILTER (raw IS NULL) AS n_null FROM everything GROUP BY ALL)
    JOIN (SELECT slot, auc FROM {_auc_sql("everything", "slot", "round(value, 12)")}) USING (slot)"""

FEATURE_CORRELATIONS = f"""
    WITH numbered AS MATERIALIZED (
        FROM {unpivot_features_sql(f"SELECT *, row_number() OVER () AS row_no FROM ({TRAIN_FEATURE_TABLE})")})
    SELECT a.slot AS slot_a, b.slot AS slot_b, a.feature AS feature_a, b.feature AS feature_b,
        if(min(a.value) < max(a.value) AND min(b.value) < max(b.value), corr(a.value, b.value), NULL) AS correlation
    FROM numbered AS a JOIN numbered AS b ON a.row_no = b.row_no AND a.slot < b.slot
    GROUP BY ALL"""

TRAIN_TEST_FEATURE_DRIFT = f"""
    WITH shares AS (
        SELECT *,
            count(*) FILTER (pair_set = 'train') OVER up / nullif(count(*) FILTER (pair_set = 'train') OVER whole, 0)
            - count(*) FILTER (pair_set = 'test') OVER up / nullif(count(*) FILTER (pair_set = 'test') OVER whole, 0)
            AS gap
        FROM {unpivot_features_sql(TRAIN_TEST_FEATURE_TABLE)}
        WINDOW whole AS (PARTITION BY slot), up AS (PARTITION BY slot ORDER BY round(value, 12)))
    SELECT slot, feature, avg(value) FILTER (pair_set = 'train') AS train_mean,
        avg(value) FILTER (pair_set = 'test') AS test_mean, max(abs(gap)) AS ks_distance
    FROM shares GROUP BY ALL"""
