"""Category-level aggregates and the category sales share of items purchased by candidate pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if

from secondsale.functions.days import is_repeat, purchase_span
from secondsale.operators.joins import lookup_join
from secondsale.schema import LISTING_KEY

CATEGORY_TOTAL_COLUMNS = ["cat_sellers", "cat_repeat_buyers", "cat_sales"]


def compute_category_totals(
    purchases: DataFrame, seller_categories: DataFrame
) -> DataFrame:
    """Count sellers, repeat buyers and sales for each category with at least one purchase.

    A seller is counted if it has any activity in the category. A repeat buyer has purchases in the
    category on at least two days, even if from different sellers.
    """
    sales = (
        purchases.groupBy("cat_id", "user_id")
        .agg(*purchase_span())
        .groupBy("cat_id")
        .agg(
            count_if(is_repeat()).alias("cat_repeat_buyers"),
            F.sum("buys").alias("cat_sales"),
        )
    )
    return add_seller_counts(sales, seller_categories)


def add_seller_counts(sales: DataFrame, seller_categories: DataFrame) -> DataFrame:
    """Join the distinct seller count to each category's repeat-buyer and sales totals."""
    seller_counts = seller_categories.groupBy("cat_id").agg(
        count_distinct("seller_id").alias("cat_sellers")
    )
    return sales.join(seller_counts, "cat_id").select("cat_id", *CATEGORY_TOTAL_COLUMNS)


def compute_listing_shares(
    candidate_purchases: DataFrame, category_totals: DataFrame
) -> DataFrame:
    """Return each listing purchased by candidates with its share of category sales and the category totals.

    The share is candidate purchases divided by all purchases in the category, so a category's shares sum to at most 1.
    """
    sales = candidate_purchases.groupBy(*LISTING_KEY).agg(
        F.sum("buys").alias("item_cand_sales")
    )
    return lookup_join(sales, category_totals, ["cat_id"]).select(
        *LISTING_KEY,
        "item_cand_sales",
        (col("item_cand_sales") / col("cat_sales")).alias("item_share"),
        *CATEGORY_TOTAL_COLUMNS,
    )
