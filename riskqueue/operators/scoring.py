"""Score accounts with fitted models. Scoring needs no shuffle and supports streaming DataFrames."""

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, exp, expr, inline, lit, struct, when

from riskqueue.functions.history import max_delay
from riskqueue.functions.literals import sql_array, sql_double
from riskqueue.functions.predicates import has_all_predictors
from riskqueue.models.dense import DenseNetwork
from riskqueue.models.encoder import Encoder
from riskqueue.models.families import RiskModel
from riskqueue.models.trees import TreeEnsemble
from riskqueue.operators.batches import broadcast_model, to_list_array, to_matrix
from riskqueue.operators.cleaning import build_feature_table
from riskqueue.operators.priority import with_priority

# Rows per inference batch, sized so that the model's intermediate arrays fit in the CPU cache.
_SCORING_BATCH_SIZE = 1024


def encode(
    accounts: DataFrame, encoder: Encoder, keep: Sequence[str] = ("id",)
) -> DataFrame:
    """Encode raw accounts, returning the `keep` columns, `delay_severity` and `features`.

    Accounts with a missing predictor are retained with null `features`.
    """
    return build_feature_table(accounts).select(
        *keep,
        max_delay().alias("delay_severity"),
        when(
            has_all_predictors(encoder.positions_by_source()), encoder.features()
        ).alias("features"),
    )


def encode_complete(
    accounts: DataFrame, encoder: Encoder, keep: Sequence[str] = ("id",)
) -> DataFrame:
    """Like `encode`, but drop accounts with a missing predictor."""
    complete = build_feature_table(accounts).filter(
        has_all_predictors(encoder.positions_by_source())
    )
    return complete.select(
        *keep, max_delay().alias("delay_severity"), encoder.features()
    )


def sigmoid(log_odds: Column) -> Column:
    """Apply the logistic function. Extreme log-odds saturate to exactly 0 or 1."""
    return 1 / (1 + exp(-log_odds))


def margin(spark: SparkSession, model: TreeEnsemble) -> Column:
    """Return the log-odds predicted by a boosted ensemble from the `features` column."""
    return _apply_model_udf(spark, model, TreeEnsemble.leaf_sum)


def risk_score(spark: SparkSession, model: RiskModel) -> Column:
    """Return the default probability predicted from `features`, or null if `features` is null.

    Linear models use a native Spark expression. Trees and networks with hidden layers would
    exceed the JVM's size limit for compiling generated code, so they run in an Arrow UDF.
    """
    if isinstance(model, TreeEnsemble):
        if model.boosted:
            return sigmoid(margin(spark, model))
        return _apply_model_udf(spark, model, TreeEnsemble.probability)
    if len(model.layers) > 1:
        return _apply_model_udf(spark, model, DenseNetwork.probability)
    ((weights, biases),) = model.layers
    products = f"zip_with(features, {sql_array(map(sql_double, weights[:, 0]))}, (x, w) -> x * w)"
    log_odds = (
        f"aggregate({products}, {sql_double(biases[0])}, (total, term) -> total + term)"
    )
    return sigmoid(expr(log_odds))


def score(encoded: DataFrame, model: RiskModel) -> DataFrame:
    """Add the model's `risk_score` and drop the `features` column."""
    score_col = risk_score(encoded.sparkSession, model)
    return encoded.withColumn("risk_score", score_col).drop("features")


def score_priorities(
    accounts: DataFrame,
    encoder: Encoder,
    model: RiskModel,
    keep: Sequence[str] = ("id",),
) -> DataFrame:
    """Return the `keep` columns, risk score, delay severity and priority for every raw account."""
    scored = score(encode(accounts, encoder, keep), model)
    return with_priority(scored.select(*keep, "risk_score", "delay_severity"))


def score_with_models(
    encoded: DataFrame,
    models: Mapping[str, RiskModel] | Mapping[int, RiskModel],
    key: str,
) -> DataFrame:
    """Score with several models in one pass, returning one row per input row and model.

    The `key` column identifies the model. An ensemble that is a prefix of a longer one is not
    broadcast or evaluated separately.
    """
    spark, score_cols = encoded.sparkSession, {}
    ensembles = [model for model in models.values() if isinstance(model, TreeEnsemble)]
    for longest in sorted(ensembles, key=lambda model: -len(model.roots)):
        nested = [
            model
            for model in ensembles
            if model not in score_cols and longest.starts_with(model)
        ]
        if len(nested) > 1:
            score_cols.update(zip(nested, _staged_risk_scores(spark, longest, nested)))
    score_cols |= {
        model: risk_score(spark, model)
        for model in models.values()
        if model not in score_cols
    }
    score_structs = [
        struct(lit(name).alias(key), score_cols[model].alias("risk_score"))
        for name, model in models.items()
    ]
    return encoded.select("*", inline(array(*score_structs))).drop("features")


def _staged_risk_scores(
    spark: SparkSession, longest: TreeEnsemble, nested: Sequence[TreeEnsemble]
) -> list[Column]:
    """Return a risk score column for each ensemble in `nested`, all prefixes of `longest`."""
    model_broadcast = broadcast_model(spark, longest)
    tree_counts = [len(model.roots) for model in nested]

    @arrow_udf("array<double>")
    def leading_sums(features: pa.Array) -> pa.Array:
        inputs = to_matrix(features)
        is_valid = features.is_valid().to_numpy(zero_copy_only=False)
        outputs = np.zeros((len(inputs), len(tree_counts)))
        for start in range(0, len(inputs), _SCORING_BATCH_SIZE):
            batch = slice(start, start + _SCORING_BATCH_SIZE)
            outputs[batch] = model_broadcast.value.leading_sums(
                inputs[batch], tree_counts
            )
        return to_list_array(outputs).take(
            pa.array(is_valid.cumsum() - 1, mask=~is_valid)
        )

    prefix_sums = leading_sums("features")
    return [
        sigmoid(prefix_sums[i]) if model.boosted else prefix_sums[i] / tree_counts[i]
        for i, model in enumerate(nested)
    ]


def _apply_model_udf(
    spark: SparkSession,
    model: RiskModel,
    method: Callable[[RiskModel, np.ndarray], np.ndarray],
) -> Column:
    model_broadcast = broadcast_model(spark, model)

    @arrow_udf("double")
    def apply_model(features: pa.Array) -> pa.Array:
        inputs = to_matrix(features)
        is_valid = features.is_valid().to_numpy(zero_copy_only=False)
        valid_indices = np.flatnonzero(is_valid)
        outputs = np.zeros(len(features))
        for start in range(0, len(inputs), _SCORING_BATCH_SIZE):
            batch = slice(start, start + _SCORING_BATCH_SIZE)
            outputs[valid_indices[batch]] = method(model_broadcast.value, inputs[batch])
        return pa.array(outputs, mask=~is_valid)

    return apply_model("features")
