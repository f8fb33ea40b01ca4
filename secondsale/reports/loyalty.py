"""Reports on repeat purchases, conversion and retention."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_size,
    bool_or,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    lit,
    map_from_arrays,
    posexplode,
    sort_array,
    struct,
    try_divide,
    when,
)

from secondsale.features.demographics import (
    impute_candidates,
    resolve_profiles,
    with_user_demographics,
)
from secondsale.features.pairs import aggregate_pair_purchases
from secondsale.features.summary import compact_purchases, summarize_purchases
from secondsale.functions.actions import is_action, is_purchase
from secondsale.functions.days import (
    collect_distinct_days,
    is_repeat,
    month_of,
    purchase_span,
)
from secondsale.operators.ordered import top_k_per_group
from secondsale.schema import (
    CART,
    CLICK,
    DEMOGRAPHICS,
    FAVOURITE,
    LISTING_KEY,
    PAIR_KEY,
    USER_DEMOGRAPHICS,
)
from secondsale.sources.scratch import materialize

LEADING_ACTIONS = (CLICK, CART, FAVOURITE)


def top_sellers(log: DataFrame, k: int = 100) -> DataFrame:
    """Return the ``k`` sellers with the most repeat buyers, breaking ties by ascending seller id."""
    sort_cols = [desc("seller_repeat_buyers"), "seller_id"]
    top_k = (
        aggregate_pair_purchases(summarize_purchases(log))
        .groupBy("seller_id")
        .agg(
            count("*").alias("seller_buyers"),
            count_if(is_repeat()).alias("seller_repeat_buyers"),
        )
        .orderBy(*sort_cols)
        .limit(k)
    )
    sort_struct = struct(
        (-col("seller_repeat_buyers")).alias("descent"), *top_k.columns
    )
    ranked = top_k.agg(sort_array(collect_list(sort_struct)).alias("standings"))
    return ranked.select(posexplode("standings").alias("index", "seller")).select(
        (col("index") + 1).alias("place"),
        *[f"seller.{name}" for name in top_k.columns],
        (col("seller.seller_repeat_buyers") / col("seller.seller_buyers")).alias(
            "repeat_rate"
        ),
    )


def top_listings(log: DataFrame, k: int = 10) -> DataFrame:
    """Return each category's ``k`` best-selling listings, with repeat buyer counts and share of category sales."""
    purchases = summarize_purchases(log)
    listings = (
        compact_purchases(purchases)
        .groupBy(*LISTING_KEY)
        .agg(
            F.sum("buys").alias("item_sales"),
            count_if(is_repeat()).alias("item_repeat_buyers"),
        )
    )
    return (
        top_k_per_group(
            listings, ["cat_id"], [desc("item_sales"), "seller_id", "item_id"], k
        )
        .join(
            purchases.groupBy("cat_id").agg(F.sum("buys").alias("cat_sales")), "cat_id"
        )
        .withColumn("category_share", col("item_sales") / col("cat_sales"))
        .select(
            "cat_id",
            "place",
            "seller_id",
            "item_id",
            "item_sales",
            "item_repeat_buyers",
            "category_share",
        )
    )


def category_loyalty(log: DataFrame) -> DataFrame:
    """Split each category's repeat buyers into those who returned to a seller and those who only switched sellers."""
    return (
        summarize_purchases(log)
        .groupBy("cat_id", *PAIR_KEY)
        .agg(*purchase_span())
        .groupBy("cat_id", "user_id")
        .agg(bool_or(is_repeat()).alias("is_loyal"), *purchase_span())
        .groupBy("cat_id")
        .agg(
            count("*").alias("buyers"),
            count_if(is_repeat()).alias("repeat_buyers"),
            count_if("is_loyal").alias("loyal_buyers"),
        )
        .withColumn("switching_buyers", col("repeat_buyers") - col("loyal_buyers"))
        .withColumn("loyalty_rate", try_divide("loyal_buyers", "repeat_buyers"))
    )


def action_conversion(log: DataFrame) -> DataFrame:
    """Count users per seller and action type, and those with 1+ or 2+ purchase days on or after their first such action."""
    first_action_days = [
        F.min(when(is_action(code), col("time_stamp"))) for code in LEADING_ACTIONS
    ]
    return (
        log.groupBy(*PAIR_KEY)
        .agg(
            map_from_arrays(
                lit(list(LEADING_ACTIONS)), array(*first_action_days)
            ).alias("first_days"),
            collect_distinct_days(is_purchase()).alias("buy_days"),
        )
        .select(
            "seller_id",
            "buy_days",
            explode("first_days").alias("action_type", "first_day"),
        )
        .filter(col("first_day").isNotNull())
        .withColumn(
            "later_days",
            array_size(F.filter("buy_days", lambda day: day >= col("first_day"))),
        )
        .groupBy("seller_id", "action_type")
        .agg(
            count("*").alias("n_users"),
            count_if(col("later_days") >= 1).alias("n_buyers"),
            count_if(col("later_days") >= 2).alias("n_repeat_buyers"),
        )
        .withColumn("conversion_rate", col("n_buyers") / col("n_users"))
    )


def peak_day_buyers(log: DataFrame, labelled_pairs: DataFrame) -> DataFrame:
    """Count each seller's buyers on the overall peak sales day, how many were new, and how many of those returned."""
    peak_row = (
        log.filter(is_purchase())
        .groupBy("time_stamp")
        .count()
        .orderBy(desc("count"), "time_stamp")
        .first()
    )
    peak_day = lit(peak_row and peak_row.time_stamp).cast("int")
    peak_day_pairs = aggregate_pair_purchases(
        summarize_purchases(log.filter(col("time_stamp") <= peak_day))
    ).filter(col("last_buy_day") == peak_day)
    labels = labelled_pairs.groupBy(*PAIR_KEY).agg(F.max("label").alias("label"))
    is_new = ~is_repeat()
    return (
        peak_day_pairs.join(labels, PAIR_KEY, "left")
        .groupBy("seller_id")
        .agg(
            peak_day.alias("peak_day"),
            count("*").alias("buyers"),
            count_if(is_new).alias("new_buyers"),
            count_if(is_new & col("label").isNotNull()).alias("labelled"),
            count_if(is_new & (col("label") == 1)).alias("returned"),
        )
        .withColumn("return_rate", try_divide("returned", "labelled"))
    )


def cohort_retention(log: DataFrame) -> DataFrame:
    """Compute monthly retention per seller, with buyers grouped into cohorts by first purchase month."""
    # Every buyer is active in their cohort month, so that month's count is the cohort size.
    cohort_size = F.max("active_buyers").over(
        Window.partitionBy("seller_id", "cohort_month")
    )
    return (
        log.filter(is_purchase())
        .groupBy(*PAIR_KEY)
        .agg(collect_set(month_of()).alias("months"))
        .select(
            "seller_id",
            array_min("months").alias("cohort_month"),
            explode("months").alias("purchase_month"),
        )
        .groupBy("seller_id", "cohort_month", "purchase_month")
        .agg(count("*").alias("active_buyers"))
        .select(
            "seller_id",
            "cohort_month",
            "purchase_month",
            cohort_size.alias("cohort_size"),
            "active_buyers",
        )
        .withColumn("retention", col("active_buyers") / col("cohort_size"))
    )


def returns_by_demographics(
    log: DataFrame, profiles: DataFrame, labelled_pairs: DataFrame
) -> DataFrame:
    """Compute repeat purchase rates by the age range and gender features, grouping imputed values separately."""
    resolved_profiles = materialize(resolve_profiles(profiles))
    imputed = impute_candidates(
        materialize(aggregate_pair_purchases(summarize_purchases(log))),
        labelled_pairs,
        resolved_profiles,
    )
    user_demographics = with_user_demographics(
        log.select("user_id").distinct(), imputed, resolved_profiles
    )
    age_imputed, gender_imputed = (
        col(feature).isNotNull() & col(name).isNull()
        for name, feature in zip(DEMOGRAPHICS, USER_DEMOGRAPHICS)
    )
    return (
        labelled_pairs.groupBy("user_id")
        .agg(count("*").alias("n_rows"), F.sum("label").alias("n_returned"))
        .join(user_demographics, "user_id", "left")
        .join(resolved_profiles, "user_id", "left")
        .groupBy(*USER_DEMOGRAPHICS, (age_imputed | gender_imputed).alias("imputed"))
        .agg(
            F.sum("n_rows").alias("n_rows"),
            count("*").alias("n_users"),
            F.sum("n_returned").alias("n_returned"),
        )
        .withColumn("return_rate", col("n_returned") / col("n_rows"))
    )
