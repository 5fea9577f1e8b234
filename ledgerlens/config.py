"""Column names, schemas, rule names and the fixed value lists of the workload."""

from __future__ import annotations

from pyspark.sql import types as T

TXN_ID = "transaction_id"
CUSTOMER_ID = "customer_id"
TXN_DT = "transaction_dt"
TXN_AMT = "transaction_amt"
CATEGORY = "merchant_category"
LABEL = "is_fraud"

# The 11 columns of a transaction record, in stored order.
TRANSACTION_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("product_line", T.StringType()),
        T.StructField("transaction_dt", T.TimestampNTZType()),
        T.StructField("transaction_amt", T.DoubleType()),
        T.StructField("card_type", T.StringType()),
        T.StructField("merchant_category", T.StringType()),
        T.StructField("merchant_region", T.StringType()),
        T.StructField("customer_home_region", T.StringType()),
        T.StructField("merchant_distance_miles", T.DoubleType()),
        T.StructField("is_fraud", T.LongType()),
    ]
)
TRANSACTION_COLUMNS = [f.name for f in TRANSACTION_SCHEMA.fields]

CUSTOMER_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("home_region", T.StringType()),
        T.StructField("product_line", T.StringType()),
        T.StructField("avg_txn_amt", T.DoubleType()),
    ]
)
CUSTOMER_COLUMNS = [f.name for f in CUSTOMER_SCHEMA.fields]

GRANT_SCHEMA = T.StructType(
    [
        T.StructField("grant_id", T.LongType()),
        T.StructField("principal", T.StringType()),
        T.StructField("role_name", T.StringType()),
        T.StructField("home_region", T.StringType()),
        T.StructField("granted_at", T.TimestampNTZType()),
        T.StructField("revoked_at", T.TimestampNTZType()),
    ]
)

TERM_SCHEMA = T.StructType(
    [
        T.StructField("position", T.LongType()),
        T.StructField("term", T.StringType()),
        T.StructField("level", T.StringType()),
        T.StructField("weight", T.DoubleType()),
        T.StructField("center", T.DoubleType()),
        T.StructField("scale", T.DoubleType()),
        T.StructField("fill_value", T.DoubleType()),
        T.StructField("model_version", T.StringType()),
    ]
)

# Quality-gate rule names, in the order they are listed on a quarantined row.
RULE_DUPLICATE = "duplicate_transaction_id"
RULE_NULL_CATEGORY = "null_merchant_category"
RULE_NEGATIVE_AMOUNT = "negative_transaction_amt"
RULES = [RULE_DUPLICATE, RULE_NULL_CATEGORY, RULE_NEGATIVE_AMOUNT]

# Features added to every clean row, in output order.
FEATURE_COLUMNS = [
    "txns_last_1hr",
    "txns_last_24hr",
    "minutes_since_last_txn",
    "rolling_avg_amt_prior_5txns",
    "amt_zscore_vs_customer_baseline",
    "is_out_of_region",
    "is_late_night",
]
VELOCITY_WINDOWS = {"txns_last_1hr": 3600, "txns_last_24hr": 86400}
LATE_NIGHT_HOURS = [0, 1, 2, 3, 4]
PRIOR_ROWS = 5

# Model inputs: nine numeric columns, then indicators of three categorical ones.
NUMERIC_FEATURES = [
    "transaction_amt",
    "merchant_distance_miles",
    "txns_last_1hr",
    "txns_last_24hr",
    "minutes_since_last_txn",
    "rolling_avg_amt_prior_5txns",
    "amt_zscore_vs_customer_baseline",
    "is_out_of_region",
    "is_late_night",
]
CATEGORICAL_FEATURES = ["card_type", "merchant_category", "product_line"]

EVAL_THRESHOLD = 0.5
MART_THRESHOLD = 0.90
# Thresholds of the precision-recall sweep.
SWEEP_THRESHOLDS = [0.10, 0.25, 0.40, 0.50, 0.60, 0.75, 0.90, 0.95]

MART_COLUMNS = [
    "transaction_id",
    "customer_id",
    "product_line",
    "transaction_dt",
    "transaction_date",
    "transaction_hour",
    "transaction_amt",
    "card_type",
    "merchant_category",
    "merchant_region",
    "customer_home_region",
    "merchant_distance_miles",
    "is_out_of_region",
    "is_late_night",
    "txns_last_1hr",
    "txns_last_24hr",
    "is_fraud",
    "lr_fraud_score",
    "lr_flagged",
]

# Value lists of the synthetic-data generators, each with its draw weights.
REGIONS = ["Northeast", "Midwest", "South", "West"]
REGION_WEIGHTS = [0.22, 0.21, 0.35, 0.22]
PRODUCT_LINES = ["Retail Checking", "Credit Card", "Personal Loan"]
PRODUCT_WEIGHTS = [0.50, 0.35, 0.15]
CARD_TYPES = ["Visa Debit", "Visa Credit", "Mastercard Debit", "Mastercard Credit", "Amex"]
CATEGORIES = [
    "Grocery",
    "Gas Station",
    "Restaurant",
    "Online Retail",
    "Electronics",
    "Travel",
    "Utilities",
    "Healthcare",
    "Entertainment",
    "ATM Withdrawal",
]
LEGIT_CATEGORY_WEIGHTS = [0.20, 0.15, 0.15, 0.15, 0.08, 0.05, 0.10, 0.05, 0.05, 0.02]
FRAUD_CATEGORY_WEIGHTS = [0.05, 0.05, 0.05, 0.35, 0.15, 0.15, 0.02, 0.03, 0.10, 0.05]
ROUND_FRAUD_AMOUNTS = [100.0, 200.0, 500.0, 1000.0, 1500.0]
