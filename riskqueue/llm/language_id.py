"""Identify the language of texts by logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all training texts. The classifier is fitted on a bounded
sample of the labelled ones: in each epoch, every shard of the sample runs FTRL from the shared
state, and the updates are averaged. Part of the sample is held out for temperature calibration.

Null texts and texts without letters are predicted as `und` with score 0, as is every text if the
training data had no labels. Rows with a null `lang` contribute only to the document frequencies.
Each row is classified independently on its full text; ties between languages are broken
alphabetically. Other columns are preserved, but `lang_pred` and `score` are overwritten.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_position,
    arrow_udf,
    broadcast,
    col,
    floor,
    get,
    lit,
    row_number,
)

from riskqueue.functions.draws import SEED, random_uniform
from riskqueue.llm.ftrl import (
    FtrlOptimizer,
    SparseRows,
    log_softmax,
    temperature_losses,
)
from riskqueue.llm.words import (
    Batches,
    decoded_blocks,
    map_batches,
    plain_words,
    sum_partition_vectors,
    text_blocks,
    to_symbols,
)
from riskqueue.operators.batches import broadcast_model
from riskqueue.operators.sizing import collect_bounded
from riskqueue.workspace import checkpoint

UNDETERMINED = "und"
MAX_LANGUAGES = 256
NGRAM_CHARACTERS = 4
FEATURE_BITS = 17

_N_FEATURES = 1 << FEATURE_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class TrainingSettings:
    """Sampling and training settings, independent of the cluster configuration.

    At most `rows_per_language` labelled rows are used per language, and one in `calibrate_every`
    is held out. Languages that reach the cap are weighted equally, regardless of their frequency.
    """

    rows_per_language: int = 2000
    calibrate_every: int = 8
    shards: int = 4
    epochs: int = 2
    optimizer: FtrlOptimizer = FtrlOptimizer()
    seed: int = SEED


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted classifier; its size is bounded by `MAX_LANGUAGES` and `FEATURE_BITS`."""

    languages: Sequence[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add the predicted language as `lang_pred` and its calibrated probability as `score`."""
        prediction = self._verdict(docs)
        return docs.withColumns(
            {name: prediction[name] for name in ("lang_pred", "score")}
        )

    def keep_confident(
        self,
        docs: DataFrame,
        min_score: float = 0.65,
        languages: Sequence[str] | None = None,
    ) -> DataFrame:
        """Keep rows predicted as one of `languages` (default: all known) with at least `min_score`."""
        prediction = self._verdict(docs)
        is_allowed = prediction["lang_pred"].isin(
            list(self.languages if languages is None else languages)
        )
        return docs.filter(is_allowed & (prediction["score"] >= min_score))

    def predict(self, texts: Sequence[str]) -> pa.StructArray:
        """Return the predicted language and score for each text in a block."""
        features = tf_idf(texts, self.idf)
        predicted_langs = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            has_features = np.diff(features.bounds) > 0
            probs = np.exp(
                log_softmax(
                    features.times(self.weights)[has_features] / self.temperature
                )
            )
            predicted_langs[has_features] = np.array(self.languages, object)[
                probs.argmax(axis=1)
            ]
            scores[has_features] = probs.max(axis=1)
        return pa.StructArray.from_arrays(
            [predicted_langs, scores], ["lang_pred", "score"]
        )

    def _verdict(self, docs: DataFrame) -> Column:
        model_bc = broadcast_model(docs.sparkSession, self)

        @arrow_udf("lang_pred string, score double")
        def identify_language(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [model_bc.value.predict(block) for _, block in decoded_blocks(texts)]
            )

        return identify_language(col("text").cast("string"))


def fit_language_identifier(
    docs: DataFrame, training: TrainingSettings = TrainingSettings()
) -> LanguageIdentifier:
    """Fit a language classifier on the `text` and `lang` columns of `docs`."""
    train_df = docs.select(col("text").cast("string"), col("lang").cast("string"))
    idf = _compute_idf(train_df)
    languages, sample_df = _sample_training_data(train_df, training)
    is_holdout = col("rank") % training.calibrate_every == 0
    state = np.zeros((2, len(languages), _N_FEATURES), np.float32)
    for epoch in range(training.epochs):
        state += _run_epoch(sample_df.filter(~is_holdout), idf, state, training, epoch)
    model = LanguageIdentifier(languages, idf, training.optimizer.weights(state))
    return _calibrate_temperature(model, sample_df.filter(is_holdout))


def has_letter(text: Column) -> Column:
    """Return whether `text` contains a Unicode letter, which is required to identify a language."""
    return text.rlike(r"\p{L}")


def term_counts(texts: Sequence[str]) -> SparseRows:
    """Count the hashed character n-grams of each text, treating non-letters as separators."""
    padding = " " * (NGRAM_CHARACTERS - 1)
    symbols = to_symbols(padding.join(["", *texts, ""]), plain_words(digits=False))
    row_keys = np.arange(len(texts) + 1, dtype=np.uint32) << FEATURE_BITS
    char_row_keys = np.repeat(
        row_keys[:-1], [len(padding) + len(text) for text in texts]
    )
    hashes = np.zeros(len(char_row_keys), np.uint32)
    keys = np.empty((NGRAM_CHARACTERS, len(char_row_keys)), np.uint32)
    for offset, ngram_keys in enumerate(keys):
        hashes += symbols[offset : offset + len(char_row_keys)]
        hashes *= _HASH_MULTIPLIER + np.uint32(2 * offset * _N_FEATURES)
        np.bitwise_or(hashes >> (32 - FEATURE_BITS), char_row_keys, out=ngram_keys)
    keys = keys.ravel()
    keys.sort()
    run_starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    keys, counts = keys[run_starts], np.diff(run_starts, append=len(keys))
    # Separator-only n-grams hash to feature 0, which is dropped.
    is_valid = keys % _N_FEATURES > 0
    keys = keys[is_valid]
    counts = counts[is_valid].astype(np.float32)
    return SparseRows(
        np.searchsorted(keys, row_keys), (keys % _N_FEATURES).astype(np.intp), counts
    )


def tf_idf(texts: Sequence[str], idf: np.ndarray) -> SparseRows:
    """Return the square roots of `term_counts` weighted by `idf`, L2-normalized per text.

    Log scaling would give a short foreign passage almost as much weight as the rest of a long text.
    """
    counts = term_counts(texts)
    values = np.sqrt(counts.values) * idf.take(counts.features)
    norms = np.sqrt(counts.sums(values**2)).astype(np.float32)
    return counts._replace(values=values / np.repeat(norms, np.diff(counts.bounds)))


def _compute_idf(df: DataFrame) -> np.ndarray:
    def count_doc_freqs(batches: Batches) -> np.ndarray:
        """Count document frequencies, storing the number of texts in the unused feature 0."""
        counts = np.zeros(_N_FEATURES, np.int64)
        for _, texts in text_blocks(batches):
            counts += np.bincount(term_counts(texts).features, minlength=_N_FEATURES)
            counts[0] += len(texts)
        return counts

    doc_freqs = sum_partition_vectors(df.select("text"), count_doc_freqs, _N_FEATURES)
    return (1 + np.log((1 + doc_freqs[0]) / (1 + doc_freqs))).astype(np.float32)


def _sample_training_data(
    df: DataFrame, training: TrainingSettings
) -> tuple[list[str], DataFrame]:
    """Return the languages and a deduplicated, stratified sample with `label` and `rank` columns."""
    labelled_df = df.filter(col("lang").isNotNull() & has_letter(col("text")))
    randomized_df = labelled_df.withColumn(
        "draw", random_uniform("language sample", "text", seed=training.seed)
    )
    lang_counts = randomized_df.groupBy("lang").agg(
        approx_count_distinct("draw").alias("size")
    )
    lang_counts = (
        collect_bounded(lang_counts, MAX_LANGUAGES, "languages")
        .sort_by("lang")
        .to_pydict()
    )
    label = array_position(lit(lang_counts["lang"]).cast("array<string>"), col("lang"))
    # Downsample each language to slightly above the cap first, to keep the window partitions small.
    fractions = [
        (1.5 * training.rows_per_language + 50) / size for size in lang_counts["size"]
    ]
    fraction = get(lit(fractions).cast("array<double>"), col("label"))
    downsampled_df = randomized_df.withColumn("label", label.cast("int") - 1).filter(
        col("draw") < fraction
    )
    deduped_df = checkpoint(
        downsampled_df.dropDuplicates(["label", "draw"]).drop("lang")
    )
    rank = row_number().over(Window.partitionBy("label").orderBy("draw"))
    ranked_df = deduped_df.select("label", "draw", rank.alias("rank"))
    ranked_df = broadcast(ranked_df.filter(col("rank") <= training.rows_per_language))
    return lang_counts["lang"], checkpoint(
        deduped_df.join(ranked_df, ["label", "draw"])
    )


def _run_epoch(
    sample_df: DataFrame,
    idf: np.ndarray,
    state: np.ndarray,
    training: TrainingSettings,
    epoch: int,
) -> np.ndarray:
    """Run one epoch on every shard, starting from `state`, and return the mean state delta."""
    randomized_df = sample_df.withColumn(
        "draw", random_uniform(f"epoch {epoch}", "draw", seed=training.seed)
    )
    shard_id = floor(col("draw") * training.shards).cast("int")
    sharded_df = randomized_df.repartitionById(
        training.shards, shard_id
    ).sortWithinPartitions("draw", "label")
    delta_fn = partial(
        _compute_state_delta,
        training.optimizer,
        broadcast_model(sample_df.sparkSession, (idf, state)),
    )
    return (
        sum_partition_vectors(sharded_df, delta_fn, state.size).reshape(state.shape)
        / training.shards
    )


def _compute_state_delta(
    optimizer: FtrlOptimizer, start: Broadcast, batches: Batches
) -> np.ndarray:
    """Train on one shard and return the flattened state delta.

    Mini-batches span Arrow batch boundaries, because those depend on the session configuration.
    """
    idf, initial_state = start.value
    state = initial_state.copy()
    examples = (
        example
        for rows, texts in text_blocks(batches)
        for example in zip(texts, rows["label"].to_pylist(), strict=True)
    )
    for mini_batch in batched(examples, optimizer.batch_rows):
        texts, labels = zip(*mini_batch)
        optimizer.learn(state, tf_idf(texts, idf), np.array(labels))
    return (state - initial_state).ravel()


def _calibrate_temperature(
    model: LanguageIdentifier, holdout_df: DataFrame
) -> LanguageIdentifier:
    n_rows = holdout_df.count()
    if n_rows == 0:
        return model
    model_bc = broadcast_model(holdout_df.sparkSession, model)

    def compute_losses(batches: Batches) -> Batches:
        for rows, texts in text_blocks(batches):
            logits = tf_idf(texts, model_bc.value.idf).times(model_bc.value.weights)
            labels = rows["label"].to_numpy()
            yield pa.record_batch(
                temperature_losses(logits, labels, doubt=1 / (n_rows + 1))
            )

    losses_df = map_batches(
        holdout_df, compute_losses, "temperature double, loss double"
    )
    totals_df = losses_df.groupBy("temperature").agg(F.sum("loss").alias("loss"))
    return replace(
        model, temperature=totals_df.orderBy("loss", "temperature").first().temperature
    )
