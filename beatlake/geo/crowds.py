"""In-memory neighbour search that a single task runs on one slice of a dense tile.

Points are stored in arrays of four rows (x, y, t, weight), one column per point, sorted by time.
"""

import numpy as np
import pandas as pd

from beatlake.geo.reach import NEIGHBOUR_COLUMNS, POINT_COLUMNS, SearchRange

# Nodes with at most this many points are searched by brute force instead of being split further.
MAX_LEAF_POINTS = 64

# When one match (witness) per cell is enough, probe every nth query point before trying the rest.
WITNESS_STRIDES = (1024, 32, 1)


def search(
    pdf: pd.DataFrame, search_range: SearchRange, witnesses_only: bool
) -> pd.DataFrame:
    """Return one row per query point and cell that contains candidate points within its range.

    Rows flagged by ``asks`` are query points; the rest are candidates. With ``witnesses_only``,
    query points skip a candidate cell once any point from their own cell has matched it.
    """
    pdf = pdf.sort_values("t")
    points = pdf[list(POINT_COLUMNS[1:])].to_numpy(float).T
    is_query = pdf["asks"].to_numpy(bool)
    cells = np.floor(points[:3].T / search_range.cell_size)
    cell_ids = pd.DataFrame(cells).groupby([0, 1, 2]).ngroup().to_numpy()
    queries = points[:, is_query]
    query_cell_ids = cell_ids[is_query]
    candidates = points[:, ~is_query]

    matches = [np.empty((8, 0))]
    for candidate_idx in pdf[~is_query].groupby(cell_ids[~is_query]).indices.values():
        cell_points = candidates[:, candidate_idx]
        pending_idx = np.arange(
            *queries[2].searchsorted(
                [cell_points[2, 0], cell_points[2, -1] + search_range.seconds + 1]
            )
        )
        for stride in WITNESS_STRIDES if witnesses_only else [1]:
            weights = _sum_weights_in_range(
                queries[:, pending_idx[::stride]], cell_points, search_range
            )
            matched_idx = pending_idx[::stride][weights > 0]
            representative = cell_points[:3, :1].repeat(len(matched_idx), axis=1)
            matches.append(
                np.vstack(
                    [queries[:, matched_idx], representative, weights[weights > 0]]
                )
            )
            pending_idx = pending_idx[
                ~np.isin(query_cell_ids[pending_idx], query_cell_ids[matched_idx])
            ]
    result_pdf = pd.DataFrame(
        np.hstack(matches).T, columns=[*POINT_COLUMNS[1:], *NEIGHBOUR_COLUMNS]
    )
    int_dtypes = dict.fromkeys(("t", "weight", "near_t", "near_weight"), "int64")
    return result_pdf.astype(int_dtypes).assign(type=pdf["type"].iloc[0])


def _sum_weights_in_range(
    queries: np.ndarray, candidates: np.ndarray, search_range: SearchRange
) -> np.ndarray:
    """Sum the weights of the candidates within range of each query point.

    Candidates are split as in a k-d tree. A node whose bounding box is entirely within the radius
    is summed using cumulative weights, and one entirely outside is pruned. Only partially
    overlapping nodes are split further.
    """
    x, y, t, _ = np.ascontiguousarray(queries)
    earliest = t - search_range.seconds
    latest = t - search_range.min_seconds
    radius_sq = search_range.feet**2
    totals = np.zeros(len(t))
    stack = [(np.arange(len(t)), candidates)]
    while stack:
        query_idx, node = stack.pop()
        (min_dx_sq, max_dx_sq), (min_dy_sq, max_dy_sq) = _squared_distance_bounds(
            x[query_idx], node[0]
        ), _squared_distance_bounds(y[query_idx], node[1])
        is_covered = max_dx_sq + max_dy_sq <= radius_sq
        full_idx, partial_idx = (
            query_idx[is_covered],
            query_idx[~is_covered & (min_dx_sq + min_dy_sq <= radius_sq)],
        )
        cumulative_weights = np.concatenate([[0], node[3].cumsum()])
        totals[full_idx] += (
            cumulative_weights[node[2].searchsorted(latest[full_idx], "right")]
            - cumulative_weights[node[2].searchsorted(earliest[full_idx], "left")]
        )
        if len(partial_idx) and node.shape[1] <= MAX_LEAF_POINTS:
            node_x, node_y, node_t = node[:3, :, None]
            in_radius = (x[partial_idx] - node_x) ** 2 + (
                y[partial_idx] - node_y
            ) ** 2 <= radius_sq
            in_time_window = (node_t >= earliest[partial_idx]) & (
                node_t <= latest[partial_idx]
            )
            totals[partial_idx] += np.einsum(
                "i,ij", node[3], in_radius & in_time_window
            )
        elif len(partial_idx):
            split_coords = node[np.ptp(node[:2], axis=1).argmax()]
            halves = np.array_split(split_coords.argsort(), 2)
            stack += [(partial_idx, node[:, np.sort(half)]) for half in halves]
    return totals


def _squared_distance_bounds(
    query_coords: np.ndarray, node_coords: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query point's min and max squared distance to the node's extent on one axis."""
    below = node_coords.min() - query_coords
    above = query_coords - node_coords.max()
    return np.maximum(below, above).clip(0) ** 2, np.minimum(below, above) ** 2
