"""Pack tokenized documents into as few fixed-size training sequences as possible.

Only documents longer than a sequence are split (Ding et al., 2024). Spark tokenizes and splits the
documents and builds a histogram of piece lengths. `bin_completion` packs that histogram, so the
packing is global while the problem size is bounded by the capacity. Spark then ranks the pieces of
each length and maps each rank to a sequence.

A null or empty text yields one piece containing only the end token. Rows are packed independently
of their `doc_id`, so duplicate rows are not deduplicated. Pieces of equal length are assigned in id
order. Empty input produces no sequences. Other document columns are ignored.
"""

import os
from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
)

from riskqueue.llm import bin_completion
from riskqueue.llm.frames import select_id_and_text
from riskqueue.llm.tokenizing import load_encoder
from riskqueue.llm.words import Batches, map_batches, text_blocks
from riskqueue.operators.batches import broadcast_model
from riskqueue.operators.ordering import with_rank
from riskqueue.operators.sizing import collect_bounded, create_local_df
from riskqueue.workspace import checkpoint

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)
_PIECE_DDL = "doc_id long, piece int, start long, length long, ids binary"
_PLACEMENT_DDL = (
    "length long, first long, last long, sequence_id long, each long, offset long"
)
# Large blocks have fewer distinct words per token.
_TOKENIZE_BLOCK_BYTES = 6 << 20


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in `directory`, which defaults to `$TOKENIZER_DIR`."""
    if not (directory := directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)):
        raise ValueError(f"Set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}")
    return os.path.join(directory, name)


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split it into pieces of at most `capacity` tokens.

    Returns `doc_id`, the zero-based `piece` index, its `start` token offset in the document, its
    `length`, and its `ids` as little-endian 32-bit integers. Only a document's first piece can be
    shorter than `capacity`. The tokenizer file only needs to exist on the driver.
    """
    if capacity < 1:
        raise ValueError("The capacity must be positive")
    definition = broadcast_model(
        docs.sparkSession, Path(tokenizer_path).read_text("utf-8")
    )
    return map_batches(
        select_id_and_text(docs),
        partial(_tokenize_and_split_batches, definition, capacity, end_id),
        _PIECE_DDL,
    )


def pack_pieces(pieces: DataFrame, capacity: int, max_steps: int = 4000) -> DataFrame:
    """Assign each (`doc_id`, `piece`, `length`) row a zero-based `sequence_id` and an `offset` in it.

    Other columns are passed through. `max_steps` limits the search for a better packing than best
    fit; all pieces are placed regardless.
    """
    pieces = pieces.drop("sequence_id", "offset")
    checkpointed = checkpoint(
        pieces.select("doc_id", "piece", "length", struct("*").alias("row"))
    )
    length_counts = np.zeros(capacity + 1, np.int64)
    for row in collect_bounded(
        checkpointed.groupBy("length").count(), capacity, "lengths"
    ).to_pylist():
        if not 0 < (row["length"] or 0) <= capacity:
            raise ValueError(
                f"A piece of length {row['length']} does not fit the capacity"
            )
        length_counts[row["length"]] = row["count"]
    packing = bin_completion.pack(length_counts, max_steps)
    placements = create_local_df(
        pieces.sparkSession, _iter_placements(packing.bins), _PLACEMENT_DDL
    )

    ranked = with_rank(checkpointed, ["doc_id", "piece"], "number", by=["length"])
    packed_pieces = ranked.join(broadcast(placements), "length").filter(
        "number BETWEEN first AND last"
    )
    return packed_pieces.selectExpr(
        "row.*",
        "sequence_id + (number - first) DIV each AS sequence_id",
        "offset + (number - first) % each * length AS offset",
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its `ids` and the `doc_ids` and `lengths` of its pieces."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    sequences = packed_pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
    )


def _tokenize_and_split_batches(
    definition: Broadcast, capacity: int, end_id: int, batches: Batches
) -> Batches:
    encode = load_encoder(definition.value)
    for rows, texts in text_blocks(batches, _TOKENIZE_BLOCK_BYTES):
        pieces = []
        for doc_id, text_ids in zip(
            rows["doc_id"].to_pylist(), encode(texts), strict=True
        ):
            ids = np.append(text_ids, end_id).astype("<u4")
            bounds = [0, *range(len(text_ids) % capacity + 1, len(ids) + 1, capacity)]
            pieces += [
                (doc_id, piece_index, start, end - start, ids[start:end].tobytes())
                for piece_index, (start, end) in enumerate(pairwise(bounds))
            ]
        yield pa.record_batch(list(zip(*pieces, strict=True)), _PIECE_SCHEMA)


def _iter_placements(bins: bin_completion.Bins) -> Iterator[tuple[int, ...]]:
    """Yield rows mapping the pieces of one length, ranked `first` to `last`, to consecutive sequences.

    The `each` column is the number of those pieces per sequence, laid out starting at `offset`.
    """
    n_placed, sequence_id = Counter(), 0
    for piece_lengths, n_sequences in bins:
        offset = 0
        for length, n_per_sequence in Counter(piece_lengths).items():
            first_rank = n_placed[length] + 1
            n_placed[length] += n_per_sequence * n_sequences
            yield length, first_rank, n_placed[
                length
            ], sequence_id, n_per_sequence, offset
            offset += n_per_sequence * length
        sequence_id += n_sequences
