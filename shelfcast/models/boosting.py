"""Least-squares gradient boosting (Friedman, 2001) for many small series at once.

MLlib fits one model per Spark job, and a retail chain has millions of series of a few hundred rows each.
Spark therefore distributes the series across tasks, and each task grows one tree for many series in
a vectorized NumPy step. Training is deterministic and never aggregates across series, so a series' model
does not depend on partitioning. Split finding is exact: every midpoint between adjacent values is evaluated.

Trees are complete and stored as heaps: node ``i`` has the children ``2i + 1`` and ``2i + 2``. A node
with no split gain has an infinite threshold, which sends every row to the left.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from shelfcast.settings import BoostingSettings

# Packed stats are one integer: a row count in the low bits and a fixed-point residual sum in the high bits.
# A single addition updates both, and sums are exact, so equally good splits tie exactly.
_COUNT_BITS = 25
_COUNT_MASK = 2**_COUNT_BITS - 1
_SUM_BITS = 62 - _COUNT_BITS

# Elements per NumPy operation: enough to amortize call overhead, and few enough to fit in a core's cache.
_STEP_CELLS = 40_000
# 8-byte values per cache line. Vector instructions take twice as long when they straddle two lines.
_CACHE_LINE_CELLS = 8
_BUFFER_CELLS = 128


@dataclass(frozen=True)
class BoostedTrees:
    """One model per series. The arrays are indexed by series, then tree, then node or leaf."""

    base: np.ndarray
    split_features: np.ndarray
    thresholds: np.ndarray
    leaf_values: np.ndarray

    def predict(
        self, features: np.ndarray, series: np.ndarray, trees: int | None = None
    ) -> np.ndarray:
        """Score each row with the model of its ``series``, optionally using only the first ``trees`` trees."""
        trees = trees or self.thresholds.shape[1]
        chunks = np.array_split(
            np.arange(len(series)), 1 + len(series) * trees // _STEP_CELLS
        )
        return np.concatenate(
            [self._predict(features[chunk], series[chunk], trees) for chunk in chunks]
        )

    def _predict(
        self, features: np.ndarray, series: np.ndarray, trees: int
    ) -> np.ndarray:
        _, total_trees, n_splits = self.thresholds.shape
        tree = series[:, None] * total_trees + np.arange(trees)
        node = np.zeros_like(tree)
        row_offsets = np.arange(len(series))[:, None] * features.shape[1]
        for _ in range(n_splits.bit_length()):
            split = tree * n_splits + node
            values = features.take(row_offsets + self.split_features.take(split))
            node = 2 * node + 1 + (values > self.thresholds.take(split))
        return self.base[series] + self.leaf_values.take(
            tree * (n_splits + 1) + node - n_splits
        ).sum(axis=1)


class _SortedRows:
    """Distinct feature values, presorted by series, then feature, then value.

    A *cut* is a split candidate: an index into a series' sorted values, which sends rows up to that value left.
    ``cuts`` holds each row's index for every feature. A *run* is the segment for one series and feature.
    """

    def __init__(self, features: np.ndarray, sizes: np.ndarray):
        self.sizes = sizes
        self.first_rows = np.cumsum(sizes) - sizes
        self.cuts = np.empty(features.shape[::-1], np.int32)
        values = []
        run_lengths = []
        for start, end in zip(self.first_rows, self.first_rows + sizes):
            order = features[start:end].T.argsort(axis=1)
            ordered = np.take_along_axis(features[start:end].T, order, axis=1)
            is_new = np.ones(order.shape, bool)
            is_new[:, 1:] = ordered[:, 1:] != ordered[:, :-1]
            np.put_along_axis(
                self.cuts[:, start:end],
                order,
                is_new.cumsum().reshape(order.shape) - 1,
                axis=1,
            )
            values.append(ordered[is_new])
            run_lengths.append(is_new.sum(axis=1))
        self.values = np.concatenate(values)
        self.run_ends = np.cumsum(run_lengths, axis=1)
        self.series_cuts = self.run_ends[:, -1]
        self.first_cuts = np.cumsum(self.series_cuts) - self.series_cuts

    def alike(self, series_ids: np.ndarray) -> Iterator[np.ndarray]:
        """Yield batches of series with similar row and cut counts, each about ``_STEP_CELLS`` elements in size."""
        extents = self.series_cuts[series_ids], self.sizes[series_ids]
        if (
            len(series_ids) == 1
            or len(series_ids) * max(extent.max() for extent in extents) <= _STEP_CELLS
        ):
            yield series_ids
            return
        most_padded = max(extents, key=lambda extent: extent.max() - extent.mean())
        for half in np.array_split(series_ids[most_padded.argsort()], 2):
            yield from self.alike(half)


class _Block:
    """A batch of series padded to equal row and cut counts, so that node statistics broadcast over the cuts.

    A padding row has zero stats and belongs to no node. A padding cut sends all of a node's rows left.
    """

    def __init__(
        self, rows: _SortedRows, series_ids: np.ndarray, settings: BoostingSettings
    ):
        sizes = rows.sizes[series_ids, None]
        run_ends = rows.run_ends[series_ids]
        row = np.arange(sizes.max())
        cut = np.arange(run_ends.max() + -run_ends.max() % _CACHE_LINE_CELLS)
        self.settings = settings
        self.series = np.arange(len(series_ids))
        self.is_row = row < sizes
        self.rows = rows.first_rows[series_ids, None] + row % sizes
        self.cuts = rows.cuts.take(self.rows, axis=1).astype(
            np.min_scalar_type(len(cut))
        )
        self.values = rows.values.take(
            rows.first_cuts[series_ids, None] + cut, mode="clip"
        )
        self.features = (cut >= run_ends[:, :-1, None]).sum(axis=1)
        self.last_cuts = run_ends[:, -1] - 1
        # Indexed by slot, series and cut. ``starts``, ``cells`` and ``later_runs`` are flat indices into it.
        self.totals = _empty_aligned(
            2 ** (settings.depth - 1), len(series_ids), len(cut)
        ).view(np.int64)
        self.starts = np.arange(0, self.totals.size, len(cut)).reshape(
            self.totals.shape[:2]
        )
        self.cells = (
            (self.cuts + self.starts[0, :, None])
            .reshape(len(self.cuts), -1)
            .T.astype(np.int32, order="C")
        )
        self.real_rows = np.flatnonzero(self.is_row)
        self.real_cells = self.cells[self.real_rows].T.astype(np.intp, order="C")
        self.later_runs = self.starts[:, :, None] + run_ends[:, :-1]
        self._scratch = _empty_aligned(3, *self.values.shape)
        self._root_sides = None
        self._bits = _empty_aligned(*self.values.shape).view(np.int64)

    def count(
        self,
        slots: slice,
        cells: np.ndarray,
        row_stats: np.ndarray,
        node_stats: np.ndarray,
    ) -> None:
        """Build cumulative histograms in the given slots of ``totals``: the packed stats left of each cut."""
        totals = self.totals[slots]
        flat_totals = self.totals.reshape(-1)
        totals.fill(0)
        for feature_cells in cells:
            np.add.at(totals.reshape(-1), feature_cells, row_stats)
        # Each run sums to its node's total, so subtracting that total resets the cumulative sum for the next run.
        flat_totals[self.later_runs[slots]] -= node_stats[:, :, None]
        totals.cumsum(axis=2, out=totals)

    def best_cuts(self, node_stats: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the best cut and its gain (reduction in squared error), indexed by slot and series.

        Ties are broken by first feature, then lowest value. If no cut has a positive gain, all rows go left.
        """
        (sums, counts), (scores, left_counts, count_product) = (
            _unpack(node_stats[:, :, None]),
            self._scratch,
        )
        means = sums / np.maximum(counts, 1)
        cut = np.empty(node_stats.shape, np.intp)
        best = np.empty(node_stats.shape)
        if self._root_sides is None:
            self._root_sides = np.array(self._sides(self.totals[0], counts[0]))
        # Hot path, so compute in place: (left sum - left count * mean)^2 / (left count * right count).
        for slot, totals in enumerate(self.totals[: len(node_stats)]):
            sides = (
                self._root_sides
                if len(node_stats) == 1
                else self._sides(totals, counts[slot])
            )
            scores[:] = np.right_shift(totals, _COUNT_BITS, out=self._bits)
            scores -= np.multiply(sides[0], means[slot], out=left_counts)
            scores *= scores
            scores /= sides[1]
            best[slot] = scores.take(
                scores.argmax(axis=1, out=cut[slot]) + self.starts[0]
            )
        return np.where(best > 0, cut, self.last_cuts), counts[:, :, 0] * np.maximum(
            best, 0
        )

    def _sides(
        self, totals: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each cut's left row count and left * right count product (negative if a child is too small)."""
        (_, left_counts, count_product), min_leaf_rows = (
            self._scratch,
            self.settings.min_leaf_rows,
        )
        left_counts[:] = np.bitwise_and(totals, _COUNT_MASK, out=self._bits)
        np.subtract(counts, left_counts, out=count_product)
        count_product *= left_counts
        if min_leaf_rows > 1:
            count_product *= count_product >= min_leaf_rows * np.maximum(
                counts - min_leaf_rows, min_leaf_rows
            )
        # The epsilon makes 0 negative and is too small to change any other integer.
        count_product -= 1e-30
        return left_counts, count_product


def fit(
    features: np.ndarray,
    labels: np.ndarray,
    series: np.ndarray,
    settings: BoostingSettings,
) -> tuple[BoostedTrees, np.ndarray]:
    """Fit one model per series; ``series`` holds each row's series index, zero-based, sorted and without gaps.

    Also returns the total split gain (reduction in squared error), indexed by series and feature.
    """
    sizes = np.bincount(series)
    if sizes.max() >> _COUNT_BITS:
        raise ValueError(f"a series of {sizes.max()} rows is too long to be daily data")
    rows = _SortedRows(features, sizes)

    # Averaging differences from the first label keeps the mean of a constant series exact.
    first_labels = labels[rows.first_rows]
    base = first_labels + np.bincount(series, labels - first_labels[series]) / sizes
    residuals = labels - base[series]
    # Boosting never increases the squared error, so no residual sum overflows at this fixed-point scale.
    scale = np.sqrt(sizes * np.bincount(series, residuals**2)) / 2**_SUM_BITS
    row_stats = (
        np.rint(residuals / np.where(scale > 0, scale, 1)[series]).astype(np.int64)
        << _COUNT_BITS
    ) + 1

    shape = len(sizes), settings.trees, 2**settings.depth - 1
    model = BoostedTrees(
        base,
        np.empty(shape, np.intp),
        np.empty(shape),
        np.empty((*shape[:2], 2**settings.depth)),
    )
    feature_gains = np.zeros((len(sizes), features.shape[1]))
    for series_ids in rows.alike(np.arange(len(sizes))):
        block = _Block(rows, series_ids, settings)
        series_index = series_ids[:, None, None]
        with np.errstate():
            # At the default buffer size NumPy copies broadcast values to every element. ``errstate`` restores the size.
            np.setbufsize(_BUFFER_CELLS)
            split_features, thresholds, gains, leaf_values = _fit_block_trees(
                block, row_stats[block.rows] * block.is_row
            )
        model.split_features[series_ids], model.thresholds[series_ids] = (
            split_features,
            thresholds,
        )
        model.leaf_values[series_ids] = leaf_values * scale[series_index]
        np.add.at(
            feature_gains,
            (series_index, split_features),
            gains * scale[series_index] ** 2,
        )
    return model, feature_gains


def _fit_block_trees(
    block: _Block, row_stats: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Fit a block's trees and return split features, thresholds, gains and leaf values, indexed by series and tree."""
    settings = block.settings
    series = block.series[:, None, None]
    trees = []
    n_splits = 2**settings.depth - 1
    # Indexed by series and slot. The last slot holds the padding rows, which are never updated.
    updates = np.zeros((len(series), n_splits + 2), np.int64)
    for _ in range(settings.trees):
        splits, node_ids, slot, leaf_stats = _grow_tree(block, row_stats)
        sums, counts = _unpack(leaf_stats)
        step = np.rint(settings.learning_rate * sums / np.maximum(counts, 1)).astype(
            np.int64
        )
        updates[:, :-1] = step.T << _COUNT_BITS
        row_stats -= _take_unchecked(
            updates, slot.astype(np.intp) + series[:, 0] * (n_splits + 2)
        )
        trees.append((*splits, node_ids, step))

    nodes, *splits, leaves, steps = (
        np.stack(part).transpose(2, 0, 1) for part in zip(*trees)
    )
    heap_order = nodes.argsort(axis=2)
    low, high, gains = (np.take_along_axis(part, heap_order, axis=2) for part in splits)
    thresholds = np.where(
        gains > 0, (block.values[series, low] + block.values[series, high]) / 2, np.inf
    )
    return (
        block.features[series, low],
        thresholds,
        gains,
        np.take_along_axis(steps, leaves.argsort(axis=2), axis=2),
    )


def _grow_tree(
    block: _Block, row_stats: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """Grow one tree per series, level by level.

    Each level's nodes are stored in *slots*. The larger child reuses its parent's slot, so only the smaller
    child's rows are aggregated again (histogram subtraction). ``node_ids`` maps slots to heap indices per series.
    Returns the splits' node ids, cuts, next cuts and gains; leaf node ids; each row's slot; and packed leaf stats.
    """
    depth, levels = block.settings.depth, []
    slot = ~block.is_row * np.min_scalar_type(2**depth).type(2**depth)
    node_stats = row_stats.sum(axis=1)[None]
    node_ids = np.zeros((1, len(row_stats)), np.intp)
    block.count(
        slice(1),
        block.real_cells,
        _take_unchecked(row_stats, block.real_rows),
        node_stats,
    )
    for level in range(1, depth + 1):
        n_slots, (cut, gain) = len(node_stats), block.best_cuts(node_stats)
        left_stats = block.totals.take(block.starts[:n_slots] + cut)
        right_is_smaller = 2 * (left_stats & _COUNT_MASK) > node_stats & _COUNT_MASK
        smaller_stats = np.where(right_is_smaller, node_stats - left_stats, left_stats)

        # Indexed by slot, series and row.
        row_cuts = block.cuts[block.features.take(block.starts[0] + cut), block.series]
        in_node = slot == np.arange(n_slots, dtype=slot.dtype)[:, None, None]
        goes_right = row_cuts > cut.astype(row_cuts.dtype)[:, :, None]
        in_smaller_child = (goes_right == right_is_smaller[:, :, None]) & in_node
        # The threshold is midway to the right child's lowest value. Other rows wrap around to the dtype maximum.
        row_cuts *= (goes_right & in_node).astype(row_cuts.dtype)
        row_cuts -= 1
        levels.append((node_ids, cut, row_cuts.min(axis=2) + 1, gain))

        is_moved = in_smaller_child.any(axis=0)
        if level < depth:
            moved_rows = np.flatnonzero(is_moved)
            cells = block.cells.take(moved_rows, axis=0).T.astype(np.intp, order="C")
            if n_slots > 1:
                cells += (
                    _take_unchecked(slot, moved_rows).astype(np.intp)
                    * block.totals[0].size
                )
            block.count(
                slice(n_slots, 2 * n_slots),
                cells,
                _take_unchecked(row_stats, moved_rows),
                smaller_stats,
            )
            block.totals[:n_slots] -= block.totals[n_slots : 2 * n_slots]
        slot += is_moved.astype(slot.dtype) * n_slots
        node_stats = np.concatenate([node_stats - smaller_stats, smaller_stats])
        node_ids = np.concatenate(
            [2 * node_ids + 2 - right_is_smaller, 2 * node_ids + 1 + right_is_smaller]
        )
    return [np.concatenate(part) for part in zip(*levels)], node_ids, slot, node_stats


def _unpack(packed_stats: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unpack stats into residual sums and row counts."""
    return (packed_stats >> _COUNT_BITS).astype(float), (
        packed_stats & _COUNT_MASK
    ).astype(float)


def _take_unchecked(values: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the values at flat indices known to be in range. Skipping the bounds check is twice as fast."""
    return values.take(positions, mode="wrap")


def _empty_aligned(*shape: int) -> np.ndarray:
    """Allocate an uninitialized array aligned to a cache line."""
    buffer = np.empty(np.prod(shape) + _CACHE_LINE_CELLS)
    return buffer[-(buffer.ctypes.data // buffer.itemsize) % _CACHE_LINE_CELLS :][
        : np.prod(shape)
    ].reshape(shape)
