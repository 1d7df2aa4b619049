"""Champion/challenger evaluation: decide whether a retrained model replaces the serving model."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from riskqueue.functions.history import max_delay
from riskqueue.models.encoder import Encoder
from riskqueue.models.families import RiskModel
from riskqueue.operators.cleaning import get_scorable_accounts
from riskqueue.operators.evaluation import evaluate_scores
from riskqueue.operators.scoring import risk_score
from riskqueue.operators.sizing import create_local_df, spread
from riskqueue.training.dataset import Design, prepare_dataset
from riskqueue.training.search import DEFAULT_PARAMS, fit_family
from riskqueue.workspace import checkpoint

Scorer = tuple[Encoder, RiskModel]

_HELD_OUT_SPLITS = ("val", "test")


@dataclass(frozen=True)
class PromotionResult:
    """The model selected for serving, the single-row `decision`, and both models' `scores`.

    The `risk_score` column of `scores` is a copy of the serving model's score.
    """

    serving: Scorer
    decision: DataFrame
    scores: DataFrame


def evaluate_challenger(
    accounts: DataFrame, champion: Scorer, family: str, design: Design
) -> PromotionResult:
    """Fit a challenger with its own encoder and promote it only if its validation AUC is higher."""
    spark = accounts.sparkSession
    dataset = prepare_dataset(accounts, design).checkpointed()
    (challenger_model,) = fit_family(dataset.train, family, [DEFAULT_PARAMS[family]])
    scorers = {"champion": champion, "challenger": (dataset.encoder, challenger_model)}

    df = spread(dataset.with_split(get_scorable_accounts(accounts)))
    for role, (encoder, model) in scorers.items():
        df = df.withColumn("features", encoder.features())
        df = df.withColumn(role, risk_score(spark, model))
    df = checkpoint(
        df.select("id", "split", "label", *scorers, max_delay().alias("delay"))
    )

    held_out_df = df.filter(col("split").isin(*_HELD_OUT_SPLITS))
    unpivoted_df = held_out_df.unpivot(
        ["split", "label"], list(scorers), "role", "risk_score"
    )
    aucs = {
        f"{role}_{split}_auc": None for role in scorers for split in _HELD_OUT_SPLITS
    }
    for row in evaluate_scores(unpivoted_df, ["role", "split"]).collect():
        aucs[f"{row.role}_{row.split}_auc"] = row.auc
    promoted = (aucs["challenger_val_auc"] or 0) > (aucs["champion_val_auc"] or 0)
    winner = "challenger" if promoted else "champion"
    schema = ", ".join(["promoted boolean", *(f"{name} double" for name in aucs)])
    scores_df = df.select(
        "id",
        "split",
        "label",
        *(col(role).alias(f"{role}_score") for role in scorers),
        lit(promoted).alias("promoted"),
        col("delay").alias("delay_severity"),
        col(winner).alias("risk_score"),
    )
    return PromotionResult(
        scorers[winner],
        create_local_df(spark, [(promoted, *aucs.values())], schema),
        scores_df,
    )
