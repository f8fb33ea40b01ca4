"""Build and save feature tables from the log, profiles and pairs. The job is resumable by stage."""

from pyspark.sql import DataFrame

from secondsale.features import stages
from secondsale.features.demographics import resolve_profiles
from secondsale.features.history import label_pairs, filter_before_cutoff
from secondsale.features.pairs import mark_candidates, pair_totals, purchase_only_totals
from secondsale.features.sellers import compute_seller_totals
from secondsale.features.summary import LogSummary, summarize_activity, compact_presence
from secondsale.features.users import user_totals
from secondsale.schema import PAIR_KEY, SELLER_COUNTS, USER_COUNTS
from secondsale.session import run_concurrently
from secondsale.sources.fingerprints import fingerprint
from secondsale.sources.folder import Folder
from secondsale.sources.saved_tables import PROGRESS, SavedTables, read_complete

PURCHASES = "purchases"
PRESENCE = "seller_presence"
CATEGORY_FEATURES = "category_features"
RESOLVED_PROFILES = "resolved_profiles"
SELLER_FEATURES = "seller_features"
SELLER_PAIR_FEATURES = "seller_pair_features"
IMPUTED_DEMOGRAPHICS = "imputed_demographics"
USER_FEATURES = "user_features"
FEATURE_TABLE = "features"

# Metadata record that fingerprints a run's log and profiles independently of its pairs.
HISTORY = "history"

# These tables contain everything derived from the log and profiles alone, so they can be reused for other pairs.
REUSABLE_TABLES = (
    PURCHASES,
    PRESENCE,
    RESOLVED_PROFILES,
    SELLER_FEATURES,
    USER_FEATURES,
)


class FeatureBuild:
    """A single run of the feature job. Each table is built and saved on demand, after its dependencies.

    ========  ======================================================================================
    Stage     Tables in the output folder
    ========  ======================================================================================
    category  purchases, seller_presence, category_features
    seller    resolved_profiles, seller_features, seller_pair_features, imputed_demographics
    user      user_features
    final     features
    ========  ======================================================================================

    The log is scanned four times: for purchases, seller presence, candidate activity and user activity.
    """

    def __init__(
        self,
        summary: LogSummary,
        profiles: DataFrame,
        pairs: DataFrame,
        saved: SavedTables,
        purchases_only: bool = False,
    ) -> None:
        self._summary = summary
        self._profiles = profiles
        self._pairs = pairs
        self._purchases_only = purchases_only
        self._spark = pairs.sparkSession
        self._saved = saved

    @classmethod
    def start(
        cls,
        log: DataFrame,
        profiles: DataFrame,
        pairs: DataFrame,
        output: Folder,
        purchases_only: bool = False,
        resume: bool = False,
        earlier: Folder | None = None,
    ) -> "FeatureBuild":
        """Start a run that overwrites every table or, with ``resume``, reuses an interrupted run's completed tables.

        Resuming requires the same options and the same selections from unchanged input files. If the
        ``earlier`` folder contains a run with the same log and profiles, its aggregates are reused.
        """
        inputs_fingerprint, history_fingerprint = run_concurrently(
            output.spark,
            lambda: fingerprint(log, profiles, pairs),
            lambda: fingerprint(log, profiles),
        )
        saved = SavedTables(
            output,
            (
                {"inputs": inputs_fingerprint, "purchases_only": purchases_only}
                if inputs_fingerprint
                else None
            ),
            resume,
        )
        output.write_record(
            HISTORY, {"inputs": inputs_fingerprint, "history": history_fingerprint}
        )
        if (
            earlier
            and history_fingerprint
            and _can_reuse_run(earlier, history_fingerprint)
        ):
            return _NewPairsBuild(log, earlier, pairs, saved, purchases_only)
        return cls(LogSummary.of(log), profiles, pairs, saved, purchases_only)

    def purchases(self) -> DataFrame:
        return self._saved.get(
            PURCHASES, lambda: mark_candidates(self._summary.purchases, self._pairs)
        )

    def presence(self) -> DataFrame:
        return self._saved.get(
            PRESENCE, lambda: compact_presence(self._summary.presence)
        )

    def categories(self) -> DataFrame:
        return self._saved.get(
            CATEGORY_FEATURES,
            lambda: stages.build_category_features(self.purchases(), self.presence()),
        )

    def profiles(self) -> DataFrame:
        return self._saved.get(
            RESOLVED_PROFILES, lambda: resolve_profiles(self._profiles)
        )

    def sellers(self) -> DataFrame:
        return self._saved.get(
            SELLER_FEATURES,
            lambda: stages.build_seller_features(
                self._seller_counts(), self.purchases(), self.profiles()
            ),
        )

    def seller_pairs(self) -> DataFrame:
        def compute() -> DataFrame:
            candidates = self._pairs.select(*PAIR_KEY).distinct()
            return stages.seller_pair_features(
                candidates,
                self._pair_counts(),
                self.purchases(),
                self.categories(),
                self.sellers(),
            )

        return self._saved.get(SELLER_PAIR_FEATURES, compute)

    def imputed(self) -> DataFrame:
        return self._saved.get(
            IMPUTED_DEMOGRAPHICS,
            lambda: stages.impute_buyer_demographics(
                self.purchases(), self.sellers(), self.profiles()
            ),
        )

    def users(self) -> DataFrame:
        return self._saved.get(
            USER_FEATURES,
            lambda: stages.user_features(
                self._user_counts(), self.imputed(), self.profiles()
            ),
        )

    def through_seller_stage(self) -> DataFrame:
        """Save all tables of the category and seller stages, and return the seller and pair features."""
        self._shared_tables()
        return run_concurrently(self._spark, self.seller_pairs, self.imputed)[0]

    def features(self) -> DataFrame:
        """Return the final feature table. Training and test pairs built together are partitioned by ``pair_set``."""

        def compute() -> DataFrame:
            # Finish the seller stage first, so a failure in the user stage doesn't require recomputing it.
            pair_features = self.through_seller_stage()
            return stages.assemble_features(self._pairs, self.users(), pair_features)

        return self._saved.get(
            FEATURE_TABLE,
            compute,
            ["pair_set"] if "pair_set" in self._pairs.columns else [],
        )

    def _shared_tables(self) -> None:
        """Build the shared upstream tables, running independent builds concurrently."""
        run_concurrently(self._spark, self.purchases, self.presence, self.profiles)
        run_concurrently(self._spark, self.categories, self.sellers)

    def _seller_counts(self) -> DataFrame:
        seller_activity = self.purchases().unionByName(
            self.presence(), allowMissingColumns=True
        )
        return compute_seller_totals(
            seller_activity.fillna(0, ["buys", "favs", "carts"])
        )

    def _pair_counts(self) -> DataFrame:
        totals_fn = purchase_only_totals if self._purchases_only else pair_totals
        return totals_fn(self._summary.activity, self._pairs.select(*PAIR_KEY))

    def _user_counts(self) -> DataFrame:
        return user_totals(self._summary.activity, self.purchases())


class _NewPairsBuild(FeatureBuild):
    """A run that reuses a previous run's tables for new pairs. It scans the log only once, for candidate activity."""

    def __init__(
        self,
        log: DataFrame,
        earlier: Folder,
        pairs: DataFrame,
        saved: SavedTables,
        purchases_only: bool,
    ) -> None:
        self._earlier = {name: read_complete(earlier, name) for name in REUSABLE_TABLES}
        summary = LogSummary(
            summarize_activity(log),
            self._earlier[PURCHASES].drop("is_candidate"),
            self._earlier[PRESENCE],
        )
        super().__init__(
            summary, self._earlier[RESOLVED_PROFILES], pairs, saved, purchases_only
        )

    def profiles(self) -> DataFrame:
        return self._saved.get(RESOLVED_PROFILES, lambda: self._profiles)

    def _seller_counts(self) -> DataFrame:
        return self._earlier[SELLER_FEATURES].select("seller_id", *SELLER_COUNTS)

    def _user_counts(self) -> DataFrame:
        return self._earlier[USER_FEATURES].select(
            "user_id", *USER_COUNTS, "user_clicks"
        )


def _can_reuse_run(run_folder: Folder, history_fingerprint: str) -> bool:
    """Return whether the folder's latest run used the same log and profiles and has all its reusable tables."""
    progress = run_folder.read_record(PROGRESS)
    if not progress or not progress["options"]:
        return False
    history_matches = run_folder.read_record(HISTORY) == {
        "inputs": progress["options"]["inputs"],
        "history": history_fingerprint,
    }
    return history_matches and all(
        name in progress["complete"] and (run_folder / name).exists()
        for name in REUSABLE_TABLES
    )


def build_features(
    log: DataFrame,
    profiles: DataFrame,
    pairs: DataFrame,
    output: Folder,
    *,
    purchases_only: bool = False,
    resume: bool = False,
    earlier: Folder | None = None,
) -> DataFrame:
    """Run the full job and return every row of ``pairs`` with its 31 features, read from the saved table.

    ``pairs`` can be any table with ``user_id`` and ``seller_id``; its other columns are passed through.
    The inputs are scanned several times, a few columns at a time, so they should be materialised tables.
    """
    return FeatureBuild.start(
        log, profiles, pairs, output, purchases_only, resume, earlier
    ).features()


def build_features_at(
    log: DataFrame, profiles: DataFrame, cutoff: int, output: Folder
) -> DataFrame:
    """Build point-in-time features for pairs with a purchase before ``cutoff``. Later rows only determine labels."""
    pairs = output.save("labelled_pairs", label_pairs(log, cutoff))
    return build_features(filter_before_cutoff(log, cutoff), profiles, pairs, output)


def read_features(output: Folder) -> DataFrame:
    """Read the final feature table of a completed run."""
    return read_complete(output, FEATURE_TABLE)
