"""Feature tables that are updated incrementally as new log batches arrive.

Each update appends the aggregates of its own rows to a ledger stored next to the tables. The log is never
rescanned, and only users and pairs with new rows are recounted. The feature tables are then derived from
the ledger, because one purchase changes its category's totals, which affects every pair that bought in it.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from secondsale.features import stages, totals
from secondsale.features.demographics import resolve_profiles
from secondsale.features.pairs import mark_candidates, pair_totals
from secondsale.features.summary import (
    LogSummary,
    compact_activity,
    compact_presence,
    compact_purchases,
)
from secondsale.features.users import user_totals
from secondsale.operators.joins import semi_join, bloom_prefilter
from secondsale.plans import feature_build as tables
from secondsale.plans.feature_build import PRESENCE, PURCHASES, read_features
from secondsale.schema import FEATURES, INITIAL_BATCH, PAIR_KEY, PAIR_COUNTS
from secondsale.session import run_concurrently
from secondsale.sources.folder import Folder
from secondsale.sources.saved_tables import SavedTables, read_complete
from secondsale.sources.versions import (
    Version,
    batch_numbers,
    latest_version,
    next_version,
)

TABLES = "tables"
USER_DAYS = "user_days"
PAIR_DAYS = "pair_days"
TOTALS = "totals"

# Maps each ledger table to the function that compacts its parts into one.
LEDGER_COMPACTORS: dict[str, Callable[[DataFrame], DataFrame]] = {
    USER_DAYS: partial(compact_activity, keys=["user_id"]),
    PAIR_DAYS: partial(compact_activity, keys=PAIR_KEY),
    PURCHASES: lambda purchases: compact_purchases(purchases, "is_candidate"),
    PRESENCE: compact_presence,
    TOTALS: totals.compact_totals,
}


@dataclass(frozen=True)
class FeatureStore:
    """Versioned feature tables and their ledger for a fixed set of pairs and profiles.

    Readers see the previous tables until the new ones are complete. The ledger is compacted after ``max_parts`` updates.
    """

    folder: Folder
    max_parts: int = 16

    @property
    def batches(self) -> frozenset[int]:
        """The batch numbers included in the current tables."""
        return latest_version(self.folder).batches

    def read(self) -> DataFrame:
        return read_features(latest_version(self.folder).folder(TABLES))

    def build(self, log: DataFrame, profiles: DataFrame, pairs: DataFrame) -> DataFrame:
        """Rebuild the store from a full log and return the feature table."""
        empty_version = latest_version(self.folder).emptied()
        with next_version(empty_version, [INITIAL_BATCH]) as draft:
            draft.layout["built_in"] = draft.number
            resolved_profiles = draft.folder(TABLES).save(
                tables.RESOLVED_PROFILES, resolve_profiles(profiles)
            )
            return _FeatureUpdate(
                LogSummary.of(log), resolved_profiles, pairs, empty_version, draft
            ).run()

    def refresh(self, batches: DataFrame) -> DataFrame:
        """Ingest the rows of every unprocessed ``batch_no`` and return the feature table."""
        current = latest_version(self.folder).committed()
        new_batch_nos = [
            batch_no
            for batch_no in batch_numbers(batches)
            if batch_no not in current.batches
        ]
        if not new_batch_nos:
            return self.read()
        new_summary = LogSummary.of(batches.filter(col("batch_no").isin(new_batch_nos)))
        resolved_profiles = (
            Version(self.folder, current.layout["built_in"])
            .folder(TABLES)
            .read_table(tables.RESOLVED_PROFILES)
        )
        with next_version(
            current, new_batch_nos, replace=current.n_parts >= self.max_parts
        ) as draft:
            return _FeatureUpdate(
                new_summary,
                resolved_profiles,
                self.read().drop(*FEATURES),
                current,
                draft,
            ).run()


class _FeatureUpdate:
    """Writes the ``draft`` version from the ``previous`` one (possibly empty) and a summary of the new rows."""

    def __init__(
        self,
        new_summary: LogSummary,
        resolved_profiles: DataFrame,
        pairs: DataFrame,
        previous: Version,
        draft: Version,
    ) -> None:
        self._news = new_summary
        self._profiles = resolved_profiles
        self._pairs = pairs
        self._previous, self._draft = previous, draft
        self._compacts = draft.n_parts <= previous.n_parts
        self._saved = SavedTables(draft.folder(TABLES), None, resume=False)

    def run(self) -> DataFrame:
        """Apply the update and return the feature table. Independent tables are written concurrently."""
        run_parallel = partial(run_concurrently, self._pairs.sparkSession)
        (purchases, deltas), presence, user_days, pair_days = run_parallel(
            self._add_purchases,
            lambda: self._add(PRESENCE, compact_presence(self._news.presence)),
            lambda: self._add(
                USER_DAYS, compact_activity(self._news.activity, ["user_id"])
            ),
            self._add_pair_days,
        )
        category_features, seller_features = run_parallel(
            lambda: self._save(
                tables.CATEGORY_FEATURES,
                totals.build_category_features(deltas, presence),
            ),
            lambda: self._save(
                tables.SELLER_FEATURES, totals.build_seller_features(deltas, presence)
            ),
        )
        user_features, pair_features = run_parallel(
            lambda: self._save_users(user_days, purchases, seller_features),
            lambda: self._save_pairs(
                pair_days, purchases, category_features, seller_features
            ),
        )
        partition_cols = ["pair_set"] if "pair_set" in self._pairs.columns else []
        return self._saved.get(
            tables.FEATURE_TABLE,
            lambda: stages.assemble_features(self._pairs, user_features, pair_features),
            partition_cols,
        )

    def _add(self, table: str, df: DataFrame) -> DataFrame:
        """Append rows to a ledger table and return the full table, which may contain duplicate keys."""
        if self._compacts:
            df = LEDGER_COMPACTORS[table](
                _read_ledger(self._previous, table, df).unionByName(df)
            )
        self._draft.write(table, df)
        return _read_ledger(self._draft, table, df)

    def _add_pair_days(self) -> DataFrame:
        pair_days = compact_activity(
            bloom_prefilter(self._news.activity, self._pairs, PAIR_KEY), PAIR_KEY
        )
        return self._add(PAIR_DAYS, semi_join(pair_days, self._pairs, PAIR_KEY))

    def _add_purchases(self) -> list[DataFrame]:
        """Append the new purchases and their deltas. Other users' past purchases are filtered out before any shuffle."""
        new_purchases = mark_candidates(self._news.purchases, self._pairs)
        all_purchases = self._add(PURCHASES, new_purchases)
        if not self._compacts:
            new_purchases = self._draft.read_parts(
                PURCHASES, [self._draft.folder(PURCHASES)], new_purchases.schema
            ).drop("version")
        relevant_purchases = new_purchases.withColumn("is_new", lit(True))
        if self._previous.n_parts:
            previous_purchases = bloom_prefilter(
                _read_ledger(self._previous, PURCHASES, new_purchases),
                new_purchases,
                ["user_id"],
            )
            relevant_purchases = relevant_purchases.unionByName(
                previous_purchases.withColumn("is_new", lit(False))
            )
        return [
            all_purchases,
            self._add(
                TOTALS,
                totals.compute_deltas(
                    relevant_purchases, col("is_new"), self._profiles
                ),
            ),
        ]

    def _save(self, table: str, df: DataFrame) -> DataFrame:
        return self._saved.get(table, lambda: df)

    def _save_users(
        self, user_days: DataFrame, purchases: DataFrame, seller_features: DataFrame
    ) -> DataFrame:
        imputed = self._save(
            tables.IMPUTED_DEMOGRAPHICS,
            stages.impute_buyer_demographics(
                purchases, seller_features, self._profiles
            ),
        )
        counts = self._counts(
            tables.USER_FEATURES, ["user_id"], user_totals, user_days, purchases
        )
        return self._save(
            tables.USER_FEATURES, stages.user_features(counts, imputed, self._profiles)
        )

    def _save_pairs(
        self,
        pair_days: DataFrame,
        purchases: DataFrame,
        category_features: DataFrame,
        seller_features: DataFrame,
    ) -> DataFrame:
        def compute_pair_counts(df: DataFrame) -> DataFrame:
            return pair_totals(df).select(*PAIR_KEY, *PAIR_COUNTS)

        candidates = self._pairs.select(*PAIR_KEY).distinct()
        counts = self._counts(
            tables.SELLER_PAIR_FEATURES, PAIR_KEY, compute_pair_counts, pair_days
        )
        pair_features = stages.seller_pair_features(
            candidates,
            counts,
            LEDGER_COMPACTORS[PURCHASES](purchases),
            category_features,
            seller_features,
        )
        return self._save(tables.SELLER_PAIR_FEATURES, pair_features)

    def _counts(
        self,
        table: str,
        keys: list[str],
        count_fn: Callable[..., DataFrame],
        *ledger_dfs: DataFrame
    ) -> DataFrame:
        """Recompute counts from the ledger for keys with new rows, and reuse the previous counts for the rest."""
        if not self._previous.n_parts:
            return count_fn(*ledger_dfs)
        changed_keys = self._news.activity.select(*keys).distinct()
        updated_counts = count_fn(
            *[df.join(changed_keys, keys, "left_semi") for df in ledger_dfs]
        )
        previous_counts = read_complete(self._previous.folder(TABLES), table).select(
            *updated_counts.columns
        )
        return previous_counts.join(changed_keys, keys, "left_anti").unionByName(
            updated_counts
        )


def _read_ledger(version: Version, table: str, template_df: DataFrame) -> DataFrame:
    return version.read(table, template_df.schema).drop("version")
