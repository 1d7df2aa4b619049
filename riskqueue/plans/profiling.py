"""Jobs that profile the account portfolio before modelling."""

from pyspark.sql import DataFrame, SparkSession

from riskqueue.operators import collinearity, profiling
from riskqueue.operators.cleaning import clean, build_feature_table
from riskqueue.operators.correlation import compute_correlations
from riskqueue.schema import BILL_COLUMNS, DERIVED_FEATURES, NUMERIC_FEATURES
from riskqueue.sources.reports import write_csv_report, write_json_report
from riskqueue.sources.tables import read_table
from riskqueue.workspace import resolve_output_folder


def portfolio_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of the portfolio's size and completeness.

    `n_complete` counts accounts with no missing predictors and `n_labelled` those with a valid
    label. `default_rate` is computed over the labelled accounts.
    """
    return profiling.summarize_accounts(read_table(spark, data_dir, "accounts"))


def preview_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five raw accounts with the lowest ids."""
    return profiling.get_first_accounts(read_table(spark, data_dir, "accounts"))


def portfolio_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return value counts for the label and the raw and cleaned education and marriage codes.

    The counts show the class imbalance and which undocumented codes cleaning remaps; `share`
    excludes nulls. Also writes two reports: `preview` contains five accounts, and `layout` gives
    the column count and confirms that `pay_0` was renamed to `pay_1`.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    accounts_df = read_table(spark, data_dir, "accounts")
    write_csv_report(profiling.get_first_accounts(accounts_df), output_dir, "preview")
    write_json_report(profiling.summarize_schema(accounts_df), output_dir, "layout")
    return profiling.count_category_codes(accounts_df)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data quality metrics for each raw column.

    Null and NaN count as missing. `n_outside` counts values outside the documented range, such as
    negative payments; these are still included in the minimum, maximum, mean and exact
    `n_distinct`.
    """
    return profiling.profile_columns(read_table(spark, data_dir, "accounts"))


def describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the distribution of each derived feature, with exact quartiles.

    Missing values are ignored, `std_value` is the sample standard deviation, and quartiles are
    interpolated between adjacent values.
    """
    return profiling.describe_columns(
        build_feature_table(read_table(spark, data_dir, "accounts")), DERIVED_FEATURES
    )


def describe_features_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five approximate percentiles of each derived feature in a single scan.

    Use this instead of `describe_features` when the extra scans are too expensive. Every
    `quantile_value` is an observed value, with no interpolation.
    """
    features_df = build_feature_table(read_table(spark, data_dir, "accounts"))
    return profiling.compute_approx_quantiles(features_df, DERIVED_FEATURES)


def default_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default rate for each customer segment.

    Each `dimension` groups all accounts by one of: sex, cleaned education, cleaned marriage,
    ten-year age band or maximum delay. Null values form the "missing" segment, and `default_rate`
    uses labelled accounts only.
    """
    return profiling.compute_segment_default_rates(
        read_table(spark, data_dir, "accounts")
    )


def status_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month transition rates between repayment statuses.

    `roll_rate` is the fraction of accounts in `from_status` that are in `to_status` a month later.
    `to_month` is 1 for the latest month. Transitions with either status missing are excluded.
    """
    return profiling.compute_roll_rates(read_table(spark, data_dir, "accounts"))


def bill_vif(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the variance inflation factor (VIF) of each monthly bill against the other five.

    A high `vif` makes the bill's logistic coefficient unreliable; values above 10 are flagged as
    `strong`. The regressions have no intercept and use the `n` accounts that have all six bills.
    """
    return collinearity.compute_vif(
        clean(read_table(spark, data_dir, "accounts")), BILL_COLUMNS
    )


def drop_collinear_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify collinear bill columns to exclude from a linear model by iterative VIF elimination.

    Each `round_no` lists the VIFs of the remaining bills and flags the highest as `dropped`,
    until none exceeds 10.
    """
    return collinearity.eliminate_collinear(
        clean(read_table(spark, data_dir, "accounts")), BILL_COLUMNS
    )


def bill_components(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reduce the six correlated bill columns to their first two principal components.

    PCA runs on the standardized bills of accounts that have all six. The `bill_loadings` report
    contains each component's loadings and explained variance.
    """
    accounts_df = clean(read_table(spark, data_dir, "accounts"))
    scores_df, loadings_df = collinearity.compute_pca(accounts_df, BILL_COLUMNS)
    write_csv_report(
        loadings_df.coalesce(1),
        resolve_output_folder(spark, output_dir),
        "bill_loadings",
    )
    return scores_df


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the numeric features and the label.

    Each pair appears once, with the names in alphabetical order, and uses the `n` accounts that
    have both values.
    """
    features_df = build_feature_table(read_table(spark, data_dir, "accounts"))
    return compute_correlations(features_df, [*NUMERIC_FEATURES, "label"])
