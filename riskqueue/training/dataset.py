"""Model-ready train, validation and test sets."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from riskqueue.functions.draws import SEED
from riskqueue.functions.history import max_delay
from riskqueue.models.encoder import Encoder
from riskqueue.operators.cleaning import get_trainable_accounts
from riskqueue.operators.encoding import fit_feature_encoder
from riskqueue.operators.sampling import (
    SPLIT_FRACTIONS,
    SplitAssignment,
    LabelCounts,
    SplitCounts,
    validate_fractions,
    oversample_defaults,
    stratified_split,
)
from riskqueue.schema import CATEGORICAL_COLUMNS, NUMERIC_FEATURES
from riskqueue.workspace import checkpoint


@dataclass(frozen=True)
class Design:
    """Model-independent configuration of a training run.

    `fractions` are the train, validation and test proportions. `seed` controls the split and all
    randomness in training. `predictors` name columns of the feature table, which includes any
    extra numeric columns of the accounts.
    """

    fractions: Sequence[float] = tuple(SPLIT_FRACTIONS.values())
    seed: int = SEED
    predictors: Sequence[str] = (*CATEGORICAL_COLUMNS, *NUMERIC_FEATURES)

    def __post_init__(self) -> None:
        validate_fractions(self.shares)
        names = set(self.predictors)
        if (
            not names
            or len(names) < len(self.predictors)
            or names & {"id", "label", "split"}
        ):
            raise ValueError(
                "Predictors must be distinct columns other than id, label and split"
            )

    @property
    def shares(self) -> dict[str, float]:
        """The fractions keyed by split name."""
        return dict(zip(SPLIT_FRACTIONS, self.fractions, strict=True))

    def without(self, *names: str) -> "Design":
        """Return a copy with the given predictors removed."""
        return replace(
            self, predictors=[name for name in self.predictors if name not in names]
        )

    def including(self, *names: str) -> "Design":
        """Return a copy with the given predictors added."""
        return replace(self, predictors=[*self.predictors, *names])


@dataclass(frozen=True)
class TrainingSet:
    """Training rows (`id`, `label`, and `features` of length `width`) and their class counts.

    Models fitted on these rows use `seed` as their random seed.
    """

    rows: DataFrame
    counts: LabelCounts
    width: int
    seed: int = SEED

    def oversampled(self) -> "TrainingSet":
        """Oversample defaults to match the non-default count, giving each copy a new id."""
        oversampled_df = oversample_defaults(self.rows, self.counts, self.seed)
        rows = oversampled_df.select(
            xxhash64("id", "copy_no").alias("id"), "label", "features"
        )
        n_defaults = self.counts.non_defaults if self.counts.defaults else 0
        return replace(
            self, rows=rows, counts=LabelCounts(self.counts.non_defaults, n_defaults)
        )


@dataclass(frozen=True)
class Dataset:
    """Encoded accounts with `id`, `split`, `label`, `delay_severity` and `features`."""

    rows: DataFrame
    encoder: Encoder
    sizes: SplitCounts
    unencoded: DataFrame
    seed: int = SEED

    def part(self, split: str) -> DataFrame:
        """Return the accounts in the given split."""
        return self.rows.filter(col("split") == split)

    @property
    def train(self) -> TrainingSet:
        """The train split, which is the only data a model may be fitted on."""
        rows = self.part("train").select("id", "label", "features")
        return TrainingSet(rows, self.sizes["train"], self.encoder.width, self.seed)

    def with_split(self, accounts: DataFrame) -> DataFrame:
        """Add the `split` column, using "serve" for accounts that are not in the dataset."""
        return accounts.join(self.rows.select("id", "split"), "id", "left").fillna(
            "serve", "split"
        )

    def checkpointed(self) -> "Dataset":
        """Return a checkpointed copy, so repeated reads do not recompute the encoding."""
        return replace(self, rows=checkpoint(self.rows))

    def fingerprint(self) -> str:
        """Return an order-independent hash of the unencoded accounts."""
        row_hash = xxhash64(*self.unencoded.columns).cast("decimal(20, 0)")
        return str(self.unencoded.agg(F.sum(row_hash)).first()[0])


def prepare_dataset(accounts: DataFrame, design: Design = Design()) -> Dataset:
    """Split and encode the complete, labelled accounts, fitting the encoder on the train split."""
    return encode_sets(split_accounts(accounts, design), design)


def split_accounts(accounts: DataFrame, design: Design) -> SplitAssignment:
    """Build the feature table of trainable accounts and assign each a stratified `split`."""
    return stratified_split(
        get_trainable_accounts(accounts, design.predictors),
        design.shares,
        seed=design.seed,
    )


def encode_sets(assignment: SplitAssignment, design: Design) -> Dataset:
    """Encode the result of `split_accounts` with an encoder fitted on its train split."""
    assigned_df, sizes = assignment
    encoder = fit_feature_encoder(
        assigned_df.filter(col("split") == "train"),
        [name for name in design.predictors if name in CATEGORICAL_COLUMNS],
        [name for name in design.predictors if name not in CATEGORICAL_COLUMNS],
    )
    encoded_df = assigned_df.select(
        "id", "split", "label", max_delay().alias("delay_severity"), encoder.features()
    )
    unencoded_df = assigned_df.select("id", "split", "label", *design.predictors)
    return Dataset(encoded_df, encoder, sizes, unencoded_df, design.seed)
