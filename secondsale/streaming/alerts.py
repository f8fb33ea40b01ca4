"""Emit a one-time alert when a customer has bought from a seller on two distinct days."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    count,
    explode,
    get,
    lit,
    max_by,
    sort_array,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from secondsale.functions.actions import is_purchase
from secondsale.schema import BATCH_SCHEMA, PAIR_KEY
from secondsale.sources.folder import Folder
from secondsale.sources.versions import Version
from secondsale.streaming.runner import appending_once, start_stateful, watch

# Staging table for each micro-batch's provisional alerts and running purchase counts per delivery.
PROVISIONAL = "provisional"
ALERT_COLUMNS = ["alert_batch", "first_day", "second_day"]


def start_repeat_buyer_alerts(
    landing_dir: str, output: Folder, available_now: bool = False, **options: str
) -> StreamingQuery:
    """Start a stream that appends one alert per user-seller pair when the user becomes a repeat buyer.

    An alert holds the triggering delivery's ``batch_no`` as ``alert_batch``, and the pair's two earliest
    purchase days as of that delivery. Deliveries must land atomically and in ascending order, but several
    may be queued, and the file source ``options`` may split them into arbitrary micro-batches. An alert
    is buffered until the stream has processed every purchase in its delivery and all earlier ones.
    """
    spark = output.spark
    # The stream allows only one aggregation, so explode each purchase into two rows, keyed by pair and by delivery.
    grouping_flags = explode(lit([True, False]))
    by_pair = col("by_pair")
    # State per pair is bounded by the number of calendar days and deliveries in which it has purchases.
    arrivals = collect_set(when(by_pair, struct("batch_no", "time_stamp")))
    state_df = (
        watch(spark, landing_dir, BATCH_SCHEMA, **options)
        .filter(is_purchase())
        .withColumn("by_pair", grouping_flags)
        .groupBy(
            *[when(by_pair, col(key)).alias(key) for key in PAIR_KEY],
            when(~by_pair, col("batch_no")).alias("delivery"),
        )
        .agg(arrivals.alias("arrivals"), count("*").alias("n"))
    )

    def emit_alerts(
        updates_df: DataFrame, temp_folder: Folder, pending_version: Version
    ) -> DataFrame:
        return _release_completed_alerts(
            _provisional_alerts(updates_df), pending_version, landing_dir
        )

    return start_stateful(
        state_df, appending_once(output, emit_alerts), output, available_now
    )


def _provisional_alerts(updates_df: DataFrame) -> DataFrame:
    arrivals = col("arrivals")
    alert_batch = col("alert_batch")
    other_day_arrivals = F.filter(
        arrivals, lambda arrival: arrival["time_stamp"] != arrivals[0]["time_stamp"]
    )
    days_as_of_alert = F.filter(
        arrivals, lambda arrival: arrival["batch_no"] <= alert_batch
    )["time_stamp"]
    return (
        updates_df.withColumn("arrivals", sort_array(arrivals))
        .withColumn("alert_batch", get(other_day_arrivals, 0)["batch_no"])
        .withColumn("days", sort_array(array_distinct(days_as_of_alert)))
        .filter(alert_batch.isNotNull() | col("delivery").isNotNull())
        .withColumns({"first_day": get("days", 0), "second_day": get("days", 1)})
        .select(*PAIR_KEY, *ALERT_COLUMNS, "delivery", "n")
    )


def _release_completed_alerts(
    provisional_df: DataFrame, version: Version, landing_dir: str
) -> DataFrame:
    """Return alerts for the deliveries this micro-batch completes, and track pending ones in the commit record."""
    version.write(PROVISIONAL, provisional_df)
    last_completed = version.layout.get("last_closed")
    first_buffered = version.layout.get("held_since", version.number)
    folders = [
        version.root / PROVISIONAL / f"version={number}"
        for number in range(first_buffered, version.number + 1)
    ]
    buffered_df = version.read_parts(PROVISIONAL, folders, provisional_df.schema)

    is_pending = (
        lit(True) if last_completed is None else col("delivery") > last_completed
    )
    counts_df = buffered_df.filter(
        col("delivery").isNotNull() & (is_pending | (col("version") == version.number))
    )
    seen_counts, expected_counts = dict(
        counts_df.groupBy("delivery").max("n").collect()
    ), dict(version.layout.get("landed", []))
    if seen_counts.keys() - expected_counts.keys():
        landing_df = version.root.spark.read.schema(BATCH_SCHEMA).parquet(
            landing_dir, recursiveFileLookup=True
        )
        purchases_df = landing_df.filter(is_purchase()).select(
            col("batch_no").alias("delivery")
        )
        expected_counts = dict(
            purchases_df.filter(is_pending).groupBy("delivery").count().collect()
        )
    if invalid_deliveries := [
        delivery
        for delivery, n_seen in seen_counts.items()
        if n_seen > expected_counts.get(delivery, 0)
    ]:
        raise ValueError(
            f"The deliveries {sorted(invalid_deliveries)} did not land whole and in ascending order"
        )

    completed = []
    for delivery in sorted(expected_counts):
        if seen_counts.get(delivery) != expected_counts[delivery]:
            break
        completed.append(delivery)
    pending = [
        [delivery, n_expected]
        for delivery, n_expected in expected_counts.items()
        if delivery not in completed
    ]
    version.layout.update(
        landed=pending,
        last_closed=max(completed, default=last_completed),
        held_since=(
            first_buffered if seen_counts.keys() - completed else version.number + 1
        ),
    )
    alerts_by_pair = buffered_df.filter(col("alert_batch").isin(completed)).groupBy(
        *PAIR_KEY
    )
    return alerts_by_pair.agg(
        *[max_by(name, "version").alias(name) for name in ALERT_COLUMNS]
    )
