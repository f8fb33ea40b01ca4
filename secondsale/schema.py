"""Schemas and codes for the marketplace tables, and the model's feature order."""

from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Values of action_type.
CLICK, CART, PURCHASE, FAVOURITE = 0, 1, 2, 3

PAIR_KEY = ["user_id", "seller_id"]
LISTING_KEY = ["cat_id", "seller_id", "item_id"]
DEMOGRAPHICS = ["age_range", "gender"]


def _table(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


LOG_SCHEMA = _table(
    user_id=LongType(),
    item_id=LongType(),
    cat_id=LongType(),
    seller_id=LongType(),
    brand_id=LongType(),
    time_stamp=IntegerType(),
    action_type=IntegerType(),
)
BATCH_SCHEMA = StructType([StructField("batch_no", IntegerType()), *LOG_SCHEMA.fields])
PROFILE_SCHEMA = _table(
    user_id=LongType(), age_range=IntegerType(), gender=IntegerType()
)
TRAIN_PAIR_SCHEMA = _table(
    user_id=LongType(), seller_id=LongType(), label=IntegerType()
)
TEST_PAIR_SCHEMA = _table(user_id=LongType(), seller_id=LongType(), remark=StringType())
LINE_SCHEMA = _table(file_id=LongType(), line_no=LongType(), line=StringType())
PAIR_LINE_SCHEMA = StructType(
    [*LINE_SCHEMA.fields, StructField("file_kind", StringType())]
)

LOG_COLUMNS = LOG_SCHEMA.fieldNames()

# Batch number of the initial log load, before any incremental batches.
INITIAL_BATCH = 0

# Model features. A feature's index in FEATURES is its slot, which breaks ties in feature selection.
USER_COUNTS = [
    "user_buy_days",
    "user_repeat_sellers",
    "user_buys",
    "user_favs",
    "user_carts",
    "user_click_days",
]
USER_DEMOGRAPHICS = ["user_age_range", "user_gender"]
SELLER_COUNTS = [
    "seller_sales",
    "seller_buyers",
    "seller_repeat_buyers",
    "seller_favs",
    "seller_carts",
]
SELLER_DEMOGRAPHICS = ["seller_mode_age_range", "seller_mode_gender"]
PAIR_COUNTS = ["pair_click_days", "pair_favs", "pair_carts", "pair_buys"]
ITEM_FEATURES = [
    "item_sales_max",
    "item_sales_min",
    "item_sales_mean",
    "item_repeat_max",
    "item_repeat_min",
    "item_repeat_mean",
]
CATEGORY_FEATURES = [
    "share_max",
    "share_min",
    "share_mean",
    "cat_sellers_max",
    "cat_repeat_buyers_max",
    "cat_sales_max",
]

USER_FEATURES = USER_COUNTS + USER_DEMOGRAPHICS
SELLER_PAIR_FEATURES = (
    SELLER_COUNTS
    + SELLER_DEMOGRAPHICS
    + PAIR_COUNTS
    + ITEM_FEATURES
    + CATEGORY_FEATURES
)
FEATURES = USER_FEATURES + SELLER_PAIR_FEATURES

FEATURE_GROUPS = {
    "user": USER_COUNTS,
    "demographics": USER_DEMOGRAPHICS + SELLER_DEMOGRAPHICS,
    "seller": SELLER_COUNTS,
    "pair": PAIR_COUNTS,
    "item": ITEM_FEATURES,
    "category": CATEGORY_FEATURES,
}
