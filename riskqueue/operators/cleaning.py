"""Build the feature table from raw accounts, using only narrow transformations (no shuffle)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, greatest, when

from riskqueue.functions.history import pay_to_bill_ratio, row_mean
from riskqueue.functions.predicates import has_all_predictors, is_labelled
from riskqueue.schema import BILL_COLUMNS, PAYMENT_COLUMNS, STATUS_COLUMNS

# Column name -> (undocumented codes, the "other" code that replaces them).
UNDOCUMENTED_CODE_MAPPINGS = {"education": ((0, 5, 6), 4), "marriage": ((0,), 3)}


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in double columns, since Spark treats NaN as the largest number."""
    double_cols = [name for name, dtype in df.dtypes if dtype == "double"]
    return df.withColumns(
        {name: expr(f"nanvl(`{name}`, NULL)") for name in double_cols}
    )


def clean(accounts: DataFrame) -> DataFrame:
    """Replace NaN with null, rename `pay_0` to `pay_1` and map undocumented codes to "other".

    This is idempotent, and neither drops rows nor imputes values.
    """
    recoded = {
        name: when(col(name).isin(*undocumented_codes), other_code).otherwise(col(name))
        for name, (undocumented_codes, other_code) in UNDOCUMENTED_CODE_MAPPINGS.items()
    }
    return (
        nan_to_null(accounts).withColumnRenamed("pay_0", "pay_1").withColumns(recoded)
    )


def with_derived_features(cleaned: DataFrame) -> DataFrame:
    """Add six features summarizing the payment history; means and maxima ignore null months."""
    with_summaries = cleaned.withColumns(
        {
            "avg_bill_amt": row_mean(BILL_COLUMNS),
            "avg_pay_amt": row_mean(PAYMENT_COLUMNS),
            "bill_amt_trend": col(BILL_COLUMNS[0]) - col(BILL_COLUMNS[-1]),
            "max_delay": greatest(*STATUS_COLUMNS),
            "avg_delay": row_mean(STATUS_COLUMNS),
        }
    )
    ratio = pay_to_bill_ratio(col("avg_pay_amt"), col("avg_bill_amt"))
    return with_summaries.withColumn("pay_to_bill_ratio", ratio)


def build_feature_table(accounts: DataFrame) -> DataFrame:
    """Clean all raw accounts and add the derived features."""
    return with_derived_features(clean(accounts))


def get_scorable_accounts(
    accounts: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the feature table for accounts with no nulls in the predictors or `extra_cols`."""
    return with_derived_features(clean(accounts).filter(has_all_predictors(extra_cols)))


def get_trainable_accounts(
    accounts: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the feature table for scorable accounts that also have a label."""
    return get_scorable_accounts(accounts.filter(is_labelled()), extra_cols)


def get_excluded_accounts(
    accounts: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the cleaned accounts excluded from training, with the first matching `reason`."""
    reason = when(~has_all_predictors(extra_cols), "incomplete").when(
        ~is_labelled(), "unlabelled"
    )
    return (
        clean(accounts).withColumn("reason", reason).filter(col("reason").isNotNull())
    )
