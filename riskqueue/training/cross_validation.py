"""Hyperparameter selection by k-fold cross-validation instead of a single validation set."""

from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from riskqueue.operators.cleaning import get_trainable_accounts
from riskqueue.operators.encoding import fit_feature_encoder
from riskqueue.operators.sampling import LabelCounts, stratified_folds
from riskqueue.operators.sizing import create_local_df
from riskqueue.training.concurrency import side_by_side
from riskqueue.training.dataset import TrainingSet
from riskqueue.training.search import Grid, compute_aucs, fit_family, best_auc_index
from riskqueue.workspace import checkpoint

N_FOLDS = 5


def cross_validate(
    accounts: DataFrame, family: str, candidates: Grid, n_folds: int = N_FOLDS
) -> DataFrame:
    """Return held-out `auc`, candidate `mean_auc` and `chosen` per `grid_index` and `fold_no`.

    The encoder is refitted for each fold to prevent leakage from the held-out accounts.
    """
    folds_df, fold_sizes = stratified_folds(
        checkpoint(get_trainable_accounts(accounts)), n_folds
    )

    def evaluate_fold(fold_no: int) -> list[float | None]:
        is_held_out = col("fold_no") == fold_no
        encoder = fit_feature_encoder(folds_df.filter(~is_held_out))
        columns = ["id", "label", encoder.features()]
        train_sizes = [
            size for other_fold, size in fold_sizes.items() if other_fold != fold_no
        ]
        counts = LabelCounts(*map(sum, zip(*train_sizes)))
        train = TrainingSet(
            folds_df.filter(~is_held_out).select(*columns), counts, encoder.width
        )
        models = fit_family(train, family, candidates)
        return compute_aucs(models, folds_df.filter(is_held_out).select(*columns))

    aucs_by_candidate = list(
        zip(*side_by_side(accounts.sparkSession, evaluate_fold, fold_sizes))
    )
    mean_aucs = [None if None in aucs else fmean(aucs) for aucs in aucs_by_candidate]
    rows = [
        (
            index,
            fold_no,
            size.total,
            auc,
            mean_aucs[index],
            index == best_auc_index(mean_aucs),
        )
        for index, aucs in enumerate(aucs_by_candidate)
        for (fold_no, size), auc in zip(fold_sizes.items(), aucs, strict=True)
    ]
    return create_local_df(
        accounts.sparkSession,
        rows,
        "grid_index int, fold_no int, n_held_out bigint, auc double, mean_auc double, "
        "chosen boolean",
    )
