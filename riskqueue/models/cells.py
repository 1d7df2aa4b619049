"""Per-cell clustering and nearest-neighbour search; all tables here are bounded in size."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from riskqueue.operators.batches import to_list_array, to_matrix

CENTER_SAMPLE_SIZE = 16_384

_MAX_CENTERS = 512
_PARTS_PER_FULL_CELL = 16
_KMEANS_ITERATIONS = 6
_ROWS_PER_STEP = 256
_QUERIES_PER_STEP = 16_384

# Hit fields: query row index, neighbour distance, ID and label, and distance to its cell's border.
_EMPTY_HITS = tuple(
    np.empty(0, dtype) for dtype in (int, float, np.int64, np.int32, float)
)


class _SplitCell(NamedTuple):
    """An internal tree node: the subcells (`parts`), each mapped to its members or its subtree."""

    parts: pa.Table
    contents: dict[int, "pa.Table | _Divided"]


def fit_centers(sample: pa.Table, min_rows: int, max_rows: int) -> pa.Table:
    """Fit k-means on a sample of a cell of `count` accounts, targeting much smaller subcells.

    Clusters with an estimated size below `min_rows` are dropped, but at least two are kept.
    """
    points = to_matrix(sample.sort_by("lot")["features"])
    n_accounts = sample["count"][0].as_py()
    n_centers = min(
        n_accounts // max(max_rows // _PARTS_PER_FULL_CELL, 2 * min_rows), _MAX_CENTERS
    )
    _, unique_indices = np.unique(points, axis=0, return_index=True)
    centers = points[np.sort(unique_indices)[:n_centers]]
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _ranking_distances(points, centers).argmin(axis=1)
        sums = np.transpose([np.bincount(assignments, column) for column in points.T])
        sizes = np.bincount(assignments)
        centers = sums[sizes > 0] / sizes[sizes > 0, None]
    sizes = np.bincount(
        _ranking_distances(points, centers).argmin(axis=1), minlength=len(centers)
    )
    centers = centers[
        sizes >= min(min_rows * len(points) / n_accounts, np.sort(sizes)[-2])
    ]
    cell_ids = pa.repeat(sample["cell"][0], len(centers))
    return pa.table(
        {
            "cell": cell_ids,
            "part_no": np.arange(len(centers)),
            "center": to_list_array(centers),
        }
    )


def descend(rows: pa.Table, parts: pa.Table) -> pa.Table:
    """Assign each row to its nearest subcell, and replicate it to other subcells within `reach`.

    The `border` column tracks the distance to the farthest cell border that a row has crossed.
    """
    if not len(parts):
        return rows
    parts = parts.sort_by("part_no")
    centers = to_matrix(parts["center"])
    features = to_matrix(rows["features"])
    center_distances = np.array(
        [np.linalg.norm(centers - center, axis=1) for center in centers]
    )
    reach, assignments = rows["reach"].to_numpy(), []
    for start in range(0, len(rows), _ROWS_PER_STEP):
        batch_slice = slice(start, start + _ROWS_PER_STEP)
        distances = _ranking_distances(features[batch_slice], centers)
        nearest = distances.argmin(axis=1)
        # Dividing by twice `center_distances` gives the distance to the bisecting hyperplane.
        border_distances = distances - distances.min(axis=1, keepdims=True)
        np.divide(
            border_distances,
            2 * center_distances[nearest],
            out=border_distances,
            where=center_distances[nearest] > 0,
        )
        is_assigned = border_distances < reach[batch_slice, None]
        is_assigned[np.arange(len(nearest)), nearest] = True
        row_indices, part_indices = np.nonzero(is_assigned)
        assignments.append(
            (start + row_indices, part_indices, border_distances[is_assigned])
        )
    row_indices, part_indices, new_borders = map(np.concatenate, zip(*assignments))
    borders = np.maximum(rows["border"].to_numpy()[row_indices], new_borders)
    assigned_rows = (
        rows.drop_columns(["cell", "border"])
        .take(row_indices)
        .append_column("border", [borders])
    )
    return assigned_rows.append_column("cell", parts["part"].take(part_indices))


def descend_by_cell(rows: pa.Table, centers: pa.Table) -> pa.Table:
    """Apply `descend` per cell; rows whose cell has no `centers` pass through unchanged."""
    parts_by_cell = dict(_group_by_cell(centers))
    has_centers = np.isin(rows["cell"].to_numpy(), list(parts_by_cell))
    reassigned = (
        descend(group, parts_by_cell[cell])
        for cell, group in _group_by_cell(rows.filter(has_centers))
    )
    aligned = (
        pa.table(group.select(rows.column_names).columns, rows.schema)
        for group in reassigned
    )
    return pa.concat_tables([rows.filter(~has_centers), *aligned])


def search_region(
    rows: pa.Table, members: pa.Table, k: int, max_rows: int
) -> Iterator[pa.Table]:
    """Find each row's `k` nearest neighbours in the region's cells within its `reach`.

    Adds three columns: `found` (the neighbours), `borders` (the distance to the border of each
    neighbour's cell) and `farthest` (the k-th neighbour's distance, or infinity if there are fewer
    than `k`).
    """
    tree = _split_cell(members, k + 1, max_rows)
    for start in range(0, len(rows), _QUERIES_PER_STEP):
        batch = rows.slice(start, _QUERIES_PER_STEP)
        leaf_queries = _iter_leaf_queries(
            batch.append_column("row_no", [np.arange(len(batch))]), tree
        )
        hits = [
            _EMPTY_HITS,
            *(_find_nearest_neighbors(*leaf_query, k) for leaf_query in leaf_queries),
        ]
        row_indices, distances, ids, labels, borders = map(np.concatenate, zip(*hits))
        order = np.lexsort((ids, distances, row_indices))
        hit_counts = np.bincount(row_indices, minlength=len(batch))
        ranks = np.arange(len(order)) - np.repeat(
            hit_counts.cumsum() - hit_counts, hit_counts
        )
        top_k = order[ranks < k]
        kth_distances = np.full(len(batch), np.inf)
        kth_distances[hit_counts >= k] = distances[order[ranks == k - 1]]
        offsets = np.append(0, np.minimum(hit_counts, k).cumsum()).astype(np.int32)
        neighbors = pa.StructArray.from_arrays(
            [distances[top_k], ids[top_k], labels[top_k]], ["distance", "id", "label"]
        )
        yield (
            batch.append_column("found", pa.ListArray.from_arrays(offsets, neighbors))
            .append_column("borders", pa.ListArray.from_arrays(offsets, borders[top_k]))
            .append_column("farthest", [kth_distances])
        )


def _group_by_cell(rows: pa.Table) -> Iterator[tuple[int, pa.Table]]:
    rows, cells = rows.combine_chunks(), rows["cell"].to_numpy()
    order = cells.argsort(kind="stable")
    unique_cells, group_starts = np.unique(cells[order], return_index=True)
    return zip(unique_cells.tolist(), map(rows.take, np.split(order, group_starts[1:])))


def _split_cell(
    members: pa.Table, min_rows: int, max_rows: int
) -> pa.Table | _SplitCell:
    if len(members) <= max_rows:
        return members
    sample = members.filter(
        members["lot"].to_numpy() * len(members) < CENTER_SAMPLE_SIZE
    )
    sample = sample.append_column("count", pa.repeat(len(members), len(sample)))
    parts = fit_centers(sample, min_rows, max_rows)
    parts = parts.append_column("part", parts["part_no"])
    groups = _group_by_cell(descend(members, parts))
    return _SplitCell(
        parts, {part: _split_cell(group, min_rows, max_rows) for part, group in groups}
    )


def _iter_leaf_queries(
    rows: pa.Table, node: pa.Table | _SplitCell
) -> Iterator[tuple[pa.Table, pa.Table]]:
    """Yield (query rows, members) for each leaf cell that has both."""
    if not isinstance(node, _SplitCell):
        if len(node):
            yield rows, node
        return
    for part, group in _group_by_cell(descend(rows, node.parts)):
        if part in node.contents:
            yield from _iter_leaf_queries(group, node.contents[part])


def _find_nearest_neighbors(
    rows: pa.Table, members: pa.Table, k: int
) -> tuple[np.ndarray, ...]:
    """Find up to `k` nearest members for each row, excluding the row itself.

    Outside a row's own cell, only members within its `radius` are returned.
    """
    members = members.sort_by("id")
    points = to_matrix(members["features"])
    ids = members["id"].to_numpy()
    queries = to_matrix(rows["features"])
    n_candidates = min(k + 1, len(points))
    candidates, distances = np.empty((len(queries), n_candidates), dtype=int), np.empty(
        (len(queries), n_candidates)
    )
    for start in range(0, len(queries), _ROWS_PER_STEP):
        batch_slice = slice(start, start + _ROWS_PER_STEP)
        candidates[batch_slice] = _ranking_distances(
            queries[batch_slice], points
        ).argpartition(n_candidates - 1)[:, :n_candidates]
        distances[batch_slice] = np.linalg.norm(
            points[candidates[batch_slice]] - queries[batch_slice, None], axis=2
        )
    distances[ids[candidates] == rows["id"].to_numpy()[:, None]] = np.inf
    order = distances.argsort(axis=1, kind="stable")[:, :k]
    candidates, distances = (
        np.take_along_axis(array, order, axis=1) for array in (candidates, distances)
    )
    borders = rows["border"].to_numpy()
    in_radius = (
        distances < np.where(borders > 0, rows["radius"].to_numpy(), np.inf)[:, None]
    )
    query_indices, candidates = np.nonzero(in_radius)[0], candidates[in_radius]
    row_indices = rows["row_no"].to_numpy()
    labels = members["label"].to_numpy()
    return (
        row_indices[query_indices],
        distances[in_radius],
        ids[candidates],
        labels[candidates],
        borders[query_indices],
    )


def _ranking_distances(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Return pairwise squared distances, minus a per-row constant that does not affect ranking."""
    centroid = points.mean(axis=0)
    centered_points = points - centroid
    distances = (rows - centroid) @ (-2 * centered_points.T)
    distances += (centered_points**2).sum(axis=1)
    return distances
