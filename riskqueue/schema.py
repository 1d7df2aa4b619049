"""Account schema and column groups."""

from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

# Monthly history columns are ordered from most recent to oldest.
MONTHS = range(1, 7)
STATUS_COLUMNS = tuple(f"pay_{month}" for month in MONTHS)
RAW_STATUS_COLUMNS = ("pay_0", *STATUS_COLUMNS[1:])
BILL_COLUMNS = tuple(f"bill_amt{month}" for month in MONTHS)
PAYMENT_COLUMNS = tuple(f"pay_amt{month}" for month in MONTHS)

CATEGORICAL_COLUMNS = ("sex", "education", "marriage")
AMOUNT_COLUMNS = ("limit_bal", *BILL_COLUMNS, *PAYMENT_COLUMNS)
RAW_PREDICTORS = (
    "limit_bal",
    *CATEGORICAL_COLUMNS,
    "age",
    *RAW_STATUS_COLUMNS,
    *BILL_COLUMNS,
    *PAYMENT_COLUMNS,
)
PREDICTORS = (
    "limit_bal",
    *CATEGORICAL_COLUMNS,
    "age",
    *STATUS_COLUMNS,
    *BILL_COLUMNS,
    *PAYMENT_COLUMNS,
)
DERIVED_FEATURES = (
    "avg_bill_amt",
    "avg_pay_amt",
    "bill_amt_trend",
    "max_delay",
    "avg_delay",
    "pay_to_bill_ratio",
)
NUMERIC_FEATURES = (
    *(name for name in PREDICTORS if name not in CATEGORICAL_COLUMNS),
    *DERIVED_FEATURES,
)

ACCOUNT_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        *(
            StructField(name, DoubleType() if name in AMOUNT_COLUMNS else IntegerType())
            for name in RAW_PREDICTORS
        ),
        StructField("label", IntegerType()),
    ]
)
ACCOUNT_COLUMNS = tuple(ACCOUNT_SCHEMA.names)
ACCOUNT_DDL = ", ".join(
    f"{field.name} {field.dataType.simpleString()}" for field in ACCOUNT_SCHEMA
)

# Sort key for an account's updates; the update with the highest key is the latest.
UPDATE_ORDER_COLUMNS = ("updated_at", "update_id")
