"""Jobs that prepare accounts for modelling: cleaning, features, splits, weights and encoding."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode_outer

from riskqueue.operators import cleaning, sampling
from riskqueue.operators.encoding import fit_feature_encoder
from riskqueue.operators.latest import get_latest_updates
from riskqueue.operators.profiling import compute_class_balance
from riskqueue.operators.scoring import encode_complete
from riskqueue.plans.inputs import load_labelled_accounts
from riskqueue.sources.model_store import load_encoder, save_encoder
from riskqueue.sources.tables import read_table, write_table
from riskqueue.training.dataset import prepare_dataset
from riskqueue.workspace import resolve_output_folder


def clean_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the column names and category codes of the raw accounts.

    `pay_0` is renamed to `pay_1`, undocumented education and marriage codes map to "other", and
    NaN becomes null. No rows are dropped and all other values are unchanged.
    """
    return cleaning.clean(read_table(spark, data_dir, "accounts"))


def derived_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the `features` table: cleaned accounts with six features derived from their history.

    The eighteen monthly columns are aggregated into the mean bill, mean payment, bill change,
    maximum and mean repayment status, and payment-to-bill ratio.
    """
    features_df = cleaning.build_feature_table(read_table(spark, data_dir, "accounts"))
    return write_table(
        features_df, resolve_output_folder(spark, output_dir), "features"
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labelled accounts to train, validation and test splits, stratified by label.

    The splits hold exactly 60, 20 and 20 percent and have the same default rate. Assignment is
    pseudorandom and depends only on the ids and labels, so it is reproducible across runs.
    """
    return sampling.stratified_split(
        load_labelled_accounts(spark, data_dir).select("id", "label")
    ).rows


def split_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accounts and defaults in each split to verify the stratification."""
    return compute_class_balance(
        stratified_split(spark, data_dir), list(sampling.SPLIT_FRACTIONS)
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add class weights to the labelled accounts to correct for class imbalance.

    `balanced_weight` averages 1 and suits logistic regression and random forests.
    `boosting_weight` is 1 for non-defaults and upweights only the defaults.
    """
    labels_df = load_labelled_accounts(spark, data_dir).select("id", "label")
    label_counts = sampling.count_labels(labels_df)
    return labels_df.withColumns(
        {
            "balanced_weight": sampling.weight_by_label(
                label_counts.balanced_weights()
            ),
            "boosting_weight": sampling.weight_by_label(
                label_counts.boosting_weights()
            ),
        }
    )


def oversample_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance the classes by oversampling defaults, for models that do not support weights.

    Each non-default appears once. An equal number of defaults is sampled with replacement, so a
    default may appear many times or not at all. `row_no` gives a shuffled training order.
    """
    labels_df = load_labelled_accounts(spark, data_dir).select("id", "label")
    balanced_df = sampling.oversample_defaults(
        labels_df, sampling.count_labels(labels_df)
    )
    return sampling.shuffle_rows(balanced_df)


def fit_encoder(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the feature encoder and write it to `saved_encoder`.

    All complete accounts are used, labelled or not. Observed categories are one-hot encoded, and
    numeric features are standardized by their mean and population standard deviation.
    """
    encoder = fit_feature_encoder(
        cleaning.get_scorable_accounts(read_table(spark, data_dir, "accounts"))
    )
    return save_encoder(spark, resolve_output_folder(spark, output_dir), encoder)


def design_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the feature vectors used to train and test all four model families.

    The encoder is fitted on the train split only, to avoid data leakage, and is written to
    `saved_encoder`. Incomplete and unlabelled accounts are written to `set_aside_accounts`.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    accounts_df = read_table(spark, data_dir, "accounts")
    dataset = prepare_dataset(accounts_df)
    write_table(
        cleaning.get_excluded_accounts(accounts_df), output_dir, "set_aside_accounts"
    )
    save_encoder(spark, output_dir, dataset.encoder)
    return dataset.rows.select("id", "split", "label", "features")


def encode_updated_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode updated accounts with the saved encoder, returning one row per account and feature.

    Only the latest update per account is used, and the account is dropped if that update is
    incomplete. Unseen categories are encoded as all zeros instead of raising an error.
    """
    encoder = load_encoder(spark, data_dir)
    latest_updates_df = get_latest_updates(
        read_table(spark, data_dir, "account_updates")
    )
    return (
        encode_complete(latest_updates_df, encoder)
        .select("id", posexplode_outer("features").alias("feature_no", "feature_value"))
        .select("id", encoder.name_of(col("feature_no")), "feature_value")
    )
