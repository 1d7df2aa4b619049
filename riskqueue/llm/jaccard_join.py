"""Find near-duplicate documents with a Chosen Path join on word n-gram Jaccard similarity.

1. Documents with identical shingle sets are deduplicated into one set, keyed by the lowest `doc_id`.
2. `chosen_paths` groups similar sets into candidate buckets.
3. Each bucket is split into blocks, and each pair of blocks forms a tile processed by one task.
   Candidates are filtered by sketch and then verified on their shingles, so every link is exact.

A pair is counted only in the first run in which it shares a bucket. Tiles can therefore emit
per-set aggregates instead of pairs, which avoids materializing all pairs of a large cluster.

Text is tokenized on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle yields one
shingle. Null or blank texts never match. Rows with a null `doc_id` are dropped. Rows with the same
`doc_id` count as one document; if their texts differ, the one with the lowest fingerprint is used.
Texts are never truncated, and other columns are ignored.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    signum,
    struct,
    to_json,
    xxhash64,
)

from riskqueue.llm import shingles
from riskqueue.llm.chosen_paths import JoinSettings, build_candidate_buckets
from riskqueue.llm.components import connected_components
from riskqueue.llm.frames import (
    Scratch,
    broadcast_if_small,
    select_id_and_text,
    join_skewed,
)
from riskqueue.llm.words import Batches, map_batches, text_blocks
from riskqueue.operators.sizing import get_shuffle_partitions
from riskqueue.workspace import checkpoint

_TILE_ASSIGNMENT_SCHEMA = pa.schema(
    {
        "path": pa.int64(),
        "tile": pa.int64(),
        "side": pa.int32(),
        "set_id": pa.int64(),
        "earlier": pa.list_(pa.int64()),
    }
)
_TILE_ASSIGNMENT_DDL = (
    "path bigint, tile bigint, side int, set_id bigint, earlier array<bigint>"
)
_ROWS_PER_BATCH = 512


def cluster_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Cluster near duplicates, returning `doc_id`, `class_id` and `n_links` for each document.

    `n_links` counts the other documents at or above the threshold, including exact duplicates.
    Each cluster is a connected component of the similarity graph, and `class_id` is its lowest id.
    """
    with Scratch(docs, "jaccard-join") as scratch:
        members, tiles = _build_members_and_tiles(docs, settings, scratch)
        aggregate_fn = partial(_aggregate_links, settings.threshold)
        links = checkpoint(
            map_batches(tiles, aggregate_fn, "node long, other long, partners long")
        )
        roots = connected_components(links.select("node", "other"), scratch)
        per_set = (
            links.unionByName(roots, allowMissingColumns=True)
            .groupBy(col("node").alias("set_id"))
            .agg(F.sum("partners").alias("partners"), F.min("root").alias("root"))
        )
        clusters = join_skewed(
            members, scratch.table(per_set), "set_id", "left"
        ).select(
            "doc_id",
            coalesce("root", "set_id").alias("class_id"),
            (coalesce("partners", lit(0)) + col("n_docs") - 1).alias("n_links"),
        )
        return checkpoint(clusters)


def find_similar_pairs(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> tuple[DataFrame, DataFrame]:
    """Return (`left_id`, `right_id`, `similarity`) pairs and the (`doc_id`, `set_id`) mapping.

    Pairs refer to set ids. Each pair appears once, with the lower id first.
    """
    with Scratch(docs, "jaccard-join") as scratch:
        members, tiles = _build_members_and_tiles(docs, settings, scratch)
        schema = "left_id long, right_id long, similarity double"
        pairs = map_batches(
            tiles, partial(_emit_similar_pairs, settings.threshold), schema
        )
        return checkpoint(pairs), checkpoint(members.select("doc_id", "set_id"))


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep one row per cluster, the one with the lowest `doc_id`, preserving all input columns."""
    valid_docs = docs.filter(col("doc_id").isNotNull())
    clusters = cluster_near_duplicates(valid_docs, settings)
    near_duplicate_ids = clusters.filter(col("doc_id") != col("class_id")).select(
        "doc_id"
    )
    canonical_docs = valid_docs.join(
        broadcast_if_small(near_duplicate_ids), "doc_id", "left_anti"
    )
    # Shuffle only the rows with a repeated doc_id to deduplicate them.
    repeated_ids = (
        valid_docs.groupBy("doc_id").count().filter(col("count") > 1).select("doc_id")
    )
    repeated_ids = broadcast_if_small(checkpoint(repeated_ids))
    row = struct(*docs.columns)
    deduplicated = canonical_docs.join(repeated_ids, "doc_id", "left_semi").groupBy(
        "doc_id"
    )
    deduplicated = deduplicated.agg(max_by(row, to_json(row)).alias("row")).select(
        "row.*"
    )
    return deduplicated.unionByName(
        canonical_docs.join(repeated_ids, "doc_id", "left_anti")
    )


def _build_members_and_tiles(
    docs: DataFrame, settings: JoinSettings, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return the document-to-set mapping and the candidate sets to verify, sorted by tile."""
    texts = select_id_and_text(docs).filter(col("doc_id").isNotNull())
    members, sets = _deduplicate_sets(texts, settings, scratch)
    buckets = build_candidate_buckets(sets, settings, scratch)

    prior_runs = (
        Window.partitionBy("set_id")
        .orderBy("run")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_entries = buckets.withColumn(
        "earlier", collect_list("path").over(prior_runs)
    )
    assignments = _assign_tiles(
        bucket_entries.join(sets.select("set_id", "n_shingles", "sketch"), "set_id")
    )
    candidates = checkpoint(
        map_batches(
            _partition_by_tile(assignments),
            partial(_filter_candidates, settings),
            _TILE_ASSIGNMENT_DDL,
        )
    )

    candidate_sets = sets.select("set_id", "fingerprint", "n_docs").join(
        candidates, "set_id", "left_semi"
    )
    candidate_texts = texts.withColumnRenamed("doc_id", "set_id").join(
        broadcast_if_small(scratch.table(candidate_sets)), "set_id"
    )
    schema = "set_id long, n_docs long, shingles binary"
    candidate_shingles = map_batches(
        candidate_texts, partial(_compute_shingles, settings), schema
    )
    return members, _partition_by_tile(
        candidate_shingles.join(candidates.hint("shuffle_hash"), "set_id")
    )


def _deduplicate_sets(
    texts: DataFrame, settings: JoinSettings, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return (`doc_id`, `set_id`, `n_docs`) per document and one sketch row per distinct set."""
    schema = "doc_id long, fingerprint binary, n_shingles long, sketch binary"
    sketches = scratch.table(
        map_batches(texts, partial(_compute_sketches, settings), schema)
    )
    min_fingerprint = F.min("fingerprint").alias("fingerprint")
    fingerprints = scratch.table(sketches.groupBy("doc_id").agg(min_fingerprint))
    groups = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("set_id"), count("*").alias("n_docs")
    )
    duplicate_groups = scratch.table(groups.filter(col("n_docs") > 1))
    members = join_skewed(
        fingerprints, duplicate_groups, "fingerprint", "left"
    ).withColumns(
        {"set_id": coalesce("set_id", "doc_id"), "n_docs": coalesce("n_docs", lit(1))}
    )
    members = scratch.table(members)
    representatives = members.filter(col("doc_id") == col("set_id"))
    join_keys = ["doc_id", "fingerprint"]
    sets = (
        sketches.filter(col("n_shingles") > 0)
        .dropDuplicates(join_keys)
        .join(representatives, join_keys)
    )
    return members.drop("fingerprint"), scratch.table(sets.drop("doc_id"))


def _assign_tiles(bucket_entries: DataFrame) -> DataFrame:
    """Assign each set to every tile that pairs its block with a block of the same bucket.

    `side` distinguishes the two blocks of a tile, and is 0 when a block is paired with itself.
    """
    block = pmod(xxhash64("set_id", "path"), col("n_blocks"))
    other_block = col("other")
    block_pairs = bucket_entries.withColumn(
        "other", explode(sequence(lit(0), col("n_blocks") - 1))
    )
    tile_id = least(block, other_block) * col("n_blocks") + greatest(block, other_block)
    assignments = block_pairs.withColumns(
        {"tile": tile_id, "side": signum(block - other_block).cast("int")}
    )
    return assignments.select(*_TILE_ASSIGNMENT_SCHEMA.names, "n_shingles", "sketch")


def _partition_by_tile(assignments: DataFrame) -> DataFrame:
    partitioned = assignments.repartition(
        get_shuffle_partitions(assignments.sparkSession), "path", "tile"
    )
    return partitioned.sortWithinPartitions("path", "tile", "set_id")


def _compute_sketches(settings: JoinSettings, batches: Batches) -> Batches:
    for batch, texts in text_blocks(batches):
        sets = shingles.shingle_sets(texts, settings.shingle_words)
        # Derive an empty set's fingerprint from its doc_id so that blank texts are not duplicates.
        fingerprints = [
            (
                xxhash.xxh3_128_digest(shingle_set.tobytes())
                if len(shingle_set)
                else b"blank %d" % doc_id
            )
            for doc_id, shingle_set in zip(
                batch["doc_id"].to_pylist(), sets, strict=True
            )
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "fingerprint": fingerprints,
                "n_shingles": [len(shingle_set) for shingle_set in sets],
                "sketch": [
                    sketch.tobytes()
                    for sketch in shingles.minhash_sketches(sets, settings.seed)
                ],
            }
        )


def _compute_shingles(settings: JoinSettings, batches: Batches) -> Batches:
    for batch, texts in text_blocks(batches):
        serialized_sets = [
            shingle_set.tobytes()
            for shingle_set in shingles.shingle_sets(texts, settings.shingle_words)
        ]
        sets_with_fingerprints = zip(
            serialized_sets, batch["fingerprint"].to_pylist(), strict=True
        )
        matches_fingerprint = [
            xxhash.xxh3_128_digest(data) == expected
            for data, expected in sets_with_fingerprints
        ]
        set_metadata = batch.select(["set_id", "n_docs"])
        yield set_metadata.append_column("shingles", pa.array(serialized_sets)).filter(
            matches_fingerprint
        )


def _iter_tiles(batches: Batches) -> Iterator[list[dict]]:
    """Yield each tile's rows, deduplicated by `set_id`, skipping tiles with only one set."""
    rows = (
        row
        for batch in batches
        for offset in range(0, len(batch), _ROWS_PER_BATCH)
        for row in batch.slice(offset, _ROWS_PER_BATCH).to_pylist()
    )
    for _, group in groupby(rows, itemgetter("path", "tile")):
        if len(tile := list({row["set_id"]: row for row in group}.values())) > 1:
            yield tile


def _tile_column(tile: list[dict], name: str) -> np.ndarray:
    return np.array([row[name] for row in tile])


def _candidate_pairs(tile: list[dict]) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index pairs to compare in this tile, excluding any that shared a prior bucket."""
    sides = _tile_column(tile, "side")
    prior_collisions = shingles.pairwise_intersection_sizes(
        [np.array(row["earlier"], np.int64) for row in tile]
    )
    left, right = np.nonzero((sides[:, None] == -sides) & (prior_collisions == 0))
    return left[left < right], right[left < right]


def _filter_candidates(settings: JoinSettings, batches: Batches) -> Batches:
    """Keep the tile assignments that belong to a pair passing both the size and sketch filters."""
    min_matches = shingles.min_matching_tokens(
        settings.threshold, (1 - settings.recall) / 100
    )
    candidates = []
    for tile in _iter_tiles(batches):
        left, right = _candidate_pairs(tile)
        if not len(left):
            continue
        sizes = _tile_column(tile, "n_shingles")
        tokens = np.frombuffer(b"".join(row["sketch"] for row in tile), np.uint32)
        size_ratio = np.minimum(sizes[left], sizes[right]) / np.maximum(
            sizes[left], sizes[right]
        )
        passes_sketch = (
            shingles.matching_tokens_upper_bound(
                tokens.reshape(len(tile), -1), left, right
            )
            >= min_matches
        )
        is_candidate = passes_sketch & (size_ratio >= settings.threshold)
        candidates += [
            tile[index] for index in np.union1d(left[is_candidate], right[is_candidate])
        ]
        if len(candidates) >= _ROWS_PER_BATCH:
            yield pa.RecordBatch.from_pylist(candidates, _TILE_ASSIGNMENT_SCHEMA)
            candidates = []
    yield pa.RecordBatch.from_pylist(candidates, _TILE_ASSIGNMENT_SCHEMA)


def _verify_pairs(
    tile: list[dict], threshold: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index pairs that reach the threshold, with their exact Jaccard similarity."""
    sets = [np.frombuffer(row["shingles"], np.uint64) for row in tile]
    sizes = np.array([len(shingle_set) for shingle_set in sets])
    left, right = _candidate_pairs(tile)
    intersection_sizes = shingles.pairwise_intersection_sizes(sets)[left, right]
    similarity = intersection_sizes / (sizes[left] + sizes[right] - intersection_sizes)
    is_similar = similarity >= threshold
    return left[is_similar], right[is_similar], similarity[is_similar]


def _emit_similar_pairs(threshold: float, batches: Batches) -> Batches:
    for tile in _iter_tiles(batches):
        set_ids, (left, right, similarity) = _tile_column(
            tile, "set_id"
        ), _verify_pairs(tile, threshold)
        yield pa.record_batch(
            {
                "left_id": set_ids[left],
                "right_id": set_ids[right],
                "similarity": similarity,
            }
        )


def _aggregate_links(threshold: float, batches: Batches) -> Batches:
    """Per tile, emit each linked set's neighbor document count and its component's lowest set id."""
    for tile in _iter_tiles(batches):
        set_ids, (left, right, _) = _tile_column(tile, "set_id"), _verify_pairs(
            tile, threshold
        )
        adjacency = np.zeros((len(tile), len(tile)), bool)
        adjacency[left, right] = adjacency[right, left] = True
        neighbor_counts = adjacency @ _tile_column(tile, "n_docs")
        local_roots = set_ids[shingles.label_components(adjacency)]
        columns = {"node": set_ids, "other": local_roots, "partners": neighbor_counts}
        yield pa.record_batch(
            {name: values[neighbor_counts > 0] for name, values in columns.items()}
        )
