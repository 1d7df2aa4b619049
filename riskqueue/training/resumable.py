"""A grid search that can be interrupted at any point and resumed by a later run."""

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from riskqueue.operators.sizing import create_local_df
from riskqueue.sources.model_store import load_encoder, load_model, save_models
from riskqueue.sources.versioned import VersionedTable
from riskqueue.training.dataset import Dataset
from riskqueue.training.search import Grid, compute_aucs, fit_family, best_auc_index

_RECORD_SCHEMA = (
    "grid_index int, params string, accounts string, attempt_no int, val_auc double"
)


@dataclass(frozen=True)
class ResumableSearch:
    """Grid search for one model family. All progress is persisted in `folder`, not in memory."""

    spark: SparkSession
    folder: str
    family: str
    candidates: Grid

    def run(self, dataset: Dataset, max_fits: int | None = None) -> int:
        """Fit the pending candidates, up to `max_fits` if given, and return how many remain.

        Each model is saved before its record is appended, so every record has a complete model.
        """
        fingerprint = dataset.fingerprint()
        completed = self.records().collect()
        expected_keys = {
            (*pair, fingerprint) for pair in enumerate(map(json.dumps, self.candidates))
        }
        if any(
            (row.grid_index, row.params, row.accounts) not in expected_keys
            for row in completed
        ):
            raise ValueError(
                f"{self.folder} holds a search over another grid or other accounts"
            )
        attempt_no = 1 + max((row.attempt_no for row in completed), default=0)
        pending = sorted(
            set(range(len(self.candidates))) - {row.grid_index for row in completed}
        )
        for index in pending[:max_fits]:
            params = self.candidates[index]
            (model,) = fit_family(dataset.train, self.family, [params])
            (val_auc,) = compute_aucs([model], dataset.part("val"))
            save_models(
                self.spark,
                self._model_dir(index),
                dataset.encoder,
                {self.family: model},
            )
            record = (index, json.dumps(params), fingerprint, attempt_no, val_auc)
            self._table().append(create_local_df(self.spark, [record], _RECORD_SCHEMA))
        return len(pending) - len(pending[:max_fits])

    def records(self) -> DataFrame:
        """Return one row per completed candidate, including the attempt that fitted it."""
        return self._table().read()

    def deliver_best(self, model_dir: str) -> int:
        """Copy the best candidate so far and its encoder to `model_dir`, and return its index."""
        records = sorted(self.records().select("grid_index", "val_auc").collect())
        index = records[best_auc_index(row.val_auc for row in records)].grid_index
        encoder = load_encoder(self.spark, self._model_dir(index))
        model = load_model(self.spark, self._model_dir(index), self.family)
        save_models(self.spark, model_dir, encoder, {self.family: model})
        return index

    def _table(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.folder}/records", _RECORD_SCHEMA)

    def _model_dir(self, index: int) -> str:
        return f"{self.folder}/candidate-{index}"
