"""Jobs that compute feature attributions for saved models and report on logged explanations."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from riskqueue.models.encoder import Encoder
from riskqueue.operators import attributions, importance, shapley
from riskqueue.operators.cleaning import get_scorable_accounts
from riskqueue.operators.latest import LIVE_MODEL
from riskqueue.operators.priority import rank_by_priority
from riskqueue.operators.sampling import sample_fixed_size
from riskqueue.operators.scoring import encode_complete
from riskqueue.operators.sizing import spread
from riskqueue.plans.inputs import load_labelled_accounts, load_live_priorities
from riskqueue.sources.model_store import load_encoder, load_model, load_models
from riskqueue.sources.reports import write_csv_report
from riskqueue.sources.tables import read_table
from riskqueue.workspace import checkpoint, resolve_output_folder


def explain_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 500 complete accounts with their feature vectors, for a quick SHAP analysis.

    The sample is random but reproducible. If there are fewer accounts, all are returned.
    """
    scorable_df = get_scorable_accounts(read_table(spark, data_dir, "accounts"))
    sample_df = sample_fixed_size(scorable_df, shapley.EXPLAINED_SAMPLE)
    return sample_df.select("sample_no", "id", load_encoder(spark, data_dir).features())


def shap_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the boosted model's per-feature SHAP values for each complete account.

    The values are exact and, together with `base_value`, sum to the account's margin (log-odds).
    """
    return attributions.by_feature(*_explain_portfolio(spark, data_dir, "boosted"))


def shap_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the random forest's per-feature SHAP values for each complete account.

    The values are exact and, together with `base_value`, sum to the predicted probability.
    """
    return attributions.by_feature(*_explain_portfolio(spark, data_dir, "forest"))


def shap_model_agnostic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the logistic and neural network models' SHAP values for each complete account.

    These models have no exact method, so the values are estimated using background samples from
    the whole portfolio. Together with `base_value`, they still sum to the predicted probability.
    """
    encoder = load_encoder(spark, data_dir)
    encoded_df = encode_complete(read_table(spark, data_dir, "accounts"), encoder)
    explanation_dfs = [
        shapley.explain_by_sampling(encoded_df, model).withColumn(
            "model_family", lit(family)
        )
        for family, model in load_models(
            spark, data_dir, ["logistic", "network"]
        ).items()
    ]
    return attributions.by_feature(
        reduce(DataFrame.unionByName, explanation_dfs),
        encoder,
        keep=["model_family", "id"],
    )


def portfolio_top_features(
    spark: SparkSession, data_dir: str, family: str = "boosted"
) -> DataFrame:
    """Return a saved model's top 15 features by mean absolute SHAP value across the portfolio.

    This is the saved-model equivalent of the full run's `top_features`. Every complete account is
    explained, and the values are aggregated within each task, so per-account rows are not shuffled.
    """
    top_features_df = attributions.strongest_features(
        *_explain_portfolio(spark, data_dir, family)
    )
    return top_features_df.select("place", "feature", "mean_abs_shap", "n_accounts")


def impurity_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved random forest's Gini feature importance on the current accounts.

    `gain` is the total impurity decrease from a feature's `n_nodes` splits, measured on complete,
    labelled accounts. `importance` is the feature's fraction of the total gain.
    """
    encoder = load_encoder(spark, data_dir)
    encoded_df = encode_complete(
        load_labelled_accounts(spark, data_dir), encoder, keep=["label"]
    )
    return importance.compute_impurity_importance(
        encoded_df, load_model(spark, data_dir, "forest"), encoder
    )


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the permutation importance of each source column for the saved boosted model.

    `auc_loss` is the drop in AUC when a column is randomly permuted across accounts. A categorical
    column's one-hot features are permuted together, and derived features are not recomputed.
    """
    encoder = load_encoder(spark, data_dir)
    encoded_df = encode_complete(
        load_labelled_accounts(spark, data_dir), encoder, keep=["id", "label"]
    )
    return importance.compute_permutation_importance(
        encoded_df, load_model(spark, data_dir, "boosted"), encoder
    )


def shap_top_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the `top_features` report, listing the top 15 features of each logged model.

    Features are ranked by mean absolute SHAP value over the model's well-formed explanations.
    """
    encoder = load_encoder(spark, data_dir)
    well_formed_df = attributions.whole_explanations(
        read_table(spark, data_dir, "attributions"), encoder
    )
    top_features_df = checkpoint(
        attributions.strongest_features(well_formed_df, encoder, ["model"])
    ).select("model", "place", "feature", "mean_abs_shap", "n_accounts")
    report_df = top_features_df.orderBy("model", "place")
    write_csv_report(
        report_df, resolve_output_folder(spark, output_dir), "top_features"
    )
    return top_features_df


def shap_summary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHAP summary (beeswarm) plot data for each model's top 15 features.

    Each well-formed explanation yields one row per feature. The row pairs the feature value with
    its SHAP value, showing whether it raises or lowers the risk.
    """
    encoder = load_encoder(spark, data_dir)
    well_formed_df = attributions.whole_explanations(
        read_table(spark, data_dir, "attributions"), encoder
    )
    return attributions.summary_points(checkpoint(well_formed_df), encoder)


def priority_reason_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reason codes that explain each delinquent account's risk score to collectors.

    Up to three source columns are taken from the live model's logged explanation. Accounts
    without one are retained with `reason_no` 0.
    """
    encoder = load_encoder(spark, data_dir)
    live_attributions_df = read_table(spark, data_dir, "attributions").filter(
        col("model") == LIVE_MODEL
    )
    # These accounts rank above all others, so filtering before ranking does not change their ranks.
    delinquent_df = load_live_priorities(spark, data_dir).filter(
        col("priority_score") > 0
    )
    ranked_df = rank_by_priority(delinquent_df).select("id", "priority_rank")
    well_formed_df = attributions.whole_explanations(live_attributions_df, encoder)
    return attributions.with_reasons(ranked_df, well_formed_df, encoder)


def attribution_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged explanations that fail validation.

    `fault` is wrong_length, missing_value, or not_additive if the base value plus the SHAP values
    differs from the model output by more than 0.0001.
    """
    attributions_df = read_table(spark, data_dir, "attributions")
    return attributions.faulty_explanations(
        attributions_df, load_encoder(spark, data_dir)
    )


def _explain_portfolio(
    spark: SparkSession, data_dir: str, family: str
) -> tuple[DataFrame, Encoder]:
    encoder = load_encoder(spark, data_dir)
    encoded_df = encode_complete(
        spread(read_table(spark, data_dir, "accounts")), encoder
    )
    return shapley.explain(encoded_df, load_model(spark, data_dir, family)), encoder
