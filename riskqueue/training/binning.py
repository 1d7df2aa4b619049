"""Bin training rows into blocks of one byte per feature for histogram-based tree training."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, pmod

from riskqueue.functions.draws import random_hash
from riskqueue.operators.batches import distribute_package, to_matrix
from riskqueue.operators.sampling import ClassWeights, sample_fixed_size
from riskqueue.training.dataset import TrainingSet

# As in MLlib, split candidates come from a sample of this size and are evaluated on all rows.
QUANTILE_SAMPLE_SIZE = 10_000


class FeatureBundles:
    """Bit-packs features with few bins into a shared code, so one histogram covers them all."""

    def __init__(self, bin_edges: np.ndarray):
        bit_widths = [
            int(n_edges).bit_length() for n_edges in (bin_edges < np.inf).sum(axis=1)
        ]
        used_bits = np.zeros(len(bit_widths), int)
        self.fields = {}
        for feature_idx, n_bits in sorted(
            enumerate(bit_widths), key=lambda item: -item[1]
        ):
            bundle_idx = int((used_bits + n_bits <= max(bit_widths)).argmax())
            self.fields[feature_idx] = bundle_idx, int(used_bits[bundle_idx]), n_bits
            used_bits[bundle_idx] += n_bits
        self.shape = max(np.count_nonzero(used_bits), 1), 1 << max(bit_widths)
        self.n_bins = bin_edges.shape[1]

    def codes(self, bins: np.ndarray) -> np.ndarray:
        """Pack `bins` of shape (n_rows, n_features) into codes of shape (n_bundles, n_rows)."""
        codes = np.zeros((self.shape[0], len(bins)), np.uint8)
        for feature_idx, (bundle_idx, shift, _) in self.fields.items():
            codes[bundle_idx] |= bins[:, feature_idx] << shift
        return codes

    def test(self, feature_idx: int, threshold_bin: int) -> tuple[int, int, int]:
        """Return the bundle index, bit mask and shifted threshold for a split on a feature."""
        bundle_idx, shift, n_bits = self.fields[feature_idx]
        return bundle_idx, ((1 << n_bits) - 1) << shift, threshold_bin << shift

    def by_input(self, histograms: np.ndarray) -> np.ndarray:
        """Convert the last two axes of `histograms` from (bundle, code) to (feature, bin)."""
        leading_shape = histograms.shape[:-2]
        unbundled = np.zeros(
            (*leading_shape, len(self.fields), max(self.n_bins, self.shape[1])),
            histograms.dtype,
        )
        for feature_idx, (bundle_idx, shift, n_bits) in self.fields.items():
            bundle_hist = histograms[..., bundle_idx, :].reshape(
                *leading_shape, -1, 1 << n_bits, 1 << shift
            )
            unbundled[..., feature_idx, : 1 << n_bits] = bundle_hist.sum(axis=(-3, -1))
        return unbundled[..., : self.n_bins]


def compute_bin_edges(
    train: TrainingSet, class_weights: ClassWeights, n_bins: int
) -> np.ndarray:
    """Compute the upper edges of up to `n_bins` bins of roughly equal weight for each feature."""
    sample = sample_fixed_size(train.rows, QUANTILE_SAMPLE_SIZE).toArrow().sort_by("id")
    row_weights = np.array(class_weights)[sample["label"].to_numpy()]
    bin_edges = np.full((train.width, n_bins), np.inf)
    for feature_edges, column in zip(bin_edges, to_matrix(sample["features"]).T):
        values, inverse = np.unique(column, return_inverse=True)
        midpoints = (values[:-1] + values[1:]) / 2
        if len(values) > n_bins:
            midpoints = midpoints[
                _equal_weight_cut_indices(
                    np.bincount(inverse, row_weights).cumsum(), n_bins
                )
            ]
        feature_edges[: len(midpoints)] = midpoints
    return bin_edges


def _equal_weight_cut_indices(
    cumulative_weights: np.ndarray, n_bins: int
) -> Sequence[int]:
    """Return the cut indices where the cumulative weight is closest to each successive quantile."""
    cut_indices = []
    weight_per_bin = cumulative_weights[-1] / n_bins
    for i, midpoint in enumerate(
        (cumulative_weights[:-1] + cumulative_weights[1:]) / 2
    ):
        if midpoint > weight_per_bin * (len(cut_indices) + 1):
            cut_indices.append(i)
    return cut_indices


def build_binned_blocks(
    train: TrainingSet, bin_edges: np.ndarray, block_rows: int
) -> tuple[DataFrame, int]:
    """Return the binned rows as blocks (`number`, `bins`, `labels`), along with the block count.

    Block contents depend only on the data and the seed, not on the cluster configuration.
    """
    distribute_package(train.rows.sparkSession)
    n_blocks = max(math.ceil(train.counts.total / block_rows), 1)

    @arrow_udf("binary")
    def bin_features(features: pa.Array) -> pa.Array:
        bins = np.array(
            [*map(np.searchsorted, bin_edges, to_matrix(features).T)], np.uint8
        )
        buffers = [None, pa.py_buffer(bins.T.tobytes())]
        return pa.Array.from_buffers(
            pa.binary(len(bin_edges)), len(features), buffers
        ).cast(pa.binary())

    def pack_block(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        labels = table["label"].to_numpy().astype(np.uint8).tobytes()
        bins = b"".join(table["bins"].to_pylist())
        return pa.table(
            {"number": table["number"][:1], "bins": [bins], "labels": [labels]}
        )

    block_id = (
        pmod(random_hash("block", "id", seed=train.seed), n_blocks)
        .cast("int")
        .alias("number")
    )
    binned_df = train.rows.select(
        block_id, "id", "label", bin_features("features").alias("bins")
    )
    grouped = binned_df.repartitionById(n_blocks, "number").groupBy("number")
    return (
        grouped.applyInArrow(pack_block, "number int, bins binary, labels binary"),
        n_blocks,
    )


def unpack_block(bins: bytes, labels: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize a block into its (n_rows, n_features) bin matrix and its labels."""
    return np.frombuffer(bins, np.uint8).reshape(len(labels), -1), np.frombuffer(
        labels, np.uint8
    )
