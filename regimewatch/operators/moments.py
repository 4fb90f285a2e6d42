"""Distributed aggregation of weighted moments per component, run on every k-means and EM iteration.

A point's moments are 1, its coordinates, and their pairwise products. Their sums, weighted by each
component's responsibility for the point, are the sufficient statistics for an iteration. Every task reduces
its partition to one small table of these sums, so an iteration has no shuffle and no key skew.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from regimewatch.runtime import register_pickle_by_value, get_target_parallelism

register_pickle_by_value(__name__)

SummaryFunction = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class FeatureBlocks:
    """Feature rows cached as binary blocks, which tasks can view as matrices without per-row conversion."""

    blocks: DataFrame
    n_features: int

    def total(self, summary_fns: Sequence[SummaryFunction]) -> list[np.ndarray]:
        """Sum each function's output over all blocks in one pass. Each maps a matrix of points to a vector."""
        n_features = self.n_features
        zeros = [fn(np.empty((0, n_features))) for fn in summary_fns]

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = zeros
            for batch in batches:
                for block in batch["block"]:
                    points = np.frombuffer(block.as_buffer()).reshape(-1, n_features)
                    totals = [
                        total + fn(points) for total, fn in zip(totals, summary_fns)
                    ]
            yield pa.record_batch({"totals": [totals]})

        partials = [
            row.totals
            for row in self.blocks.mapInArrow(
                sum_partition, "totals array<array<double>>"
            ).collect()
        ]
        return [np.sum(parts, axis=0) for parts in zip(zeros, *partials)]


@contextmanager
def cached_points(rows: DataFrame, features: Sequence[str]) -> Iterator[FeatureBlocks]:
    """Cache ``features`` for the duration of a fit. Blocks lost on executor failure are recomputed from lineage."""

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = np.column_stack(
                [column.to_numpy() for column in batch.columns]
            ).astype(float)
            yield pa.record_batch({"block": [matrix.tobytes()]})

    blocks_df = rows.select(*features).mapInArrow(pack_blocks, "block binary").persist()
    try:
        # Each task returns one row, so after coalescing the collected result scales with cluster size, not data size.
        yield FeatureBlocks(
            blocks_df.coalesce(get_target_parallelism(rows.sparkSession)), len(features)
        )
    finally:
        blocks_df.unpersist()


def posterior_sums(
    log_peaks: np.ndarray, means: np.ndarray, whitenings: np.ndarray, points: np.ndarray
) -> np.ndarray:
    """Return the log-likelihood of the points, followed by each component's posterior-weighted moments.

    Moments are centred on each component's mean to preserve precision for low-variance components far from the origin.
    """
    offsets = np.ascontiguousarray(points.T) - means[:, :, None]
    log_densities = log_peaks[:, None] - np.square(whitenings @ offsets).sum(axis=1) / 2
    log_max = log_densities.max(axis=0)
    densities = np.exp(log_densities - log_max)
    total = densities.sum(axis=0)
    return np.append(
        (log_max + np.log(total)).sum(),
        list(map(_compute_weighted_moments, densities / total, offsets)),
    )


def nearest_centre_sums(centres: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Assign points to their nearest centre and sum the raw moments per cluster. Ties go to the first centre."""
    coordinates = np.ascontiguousarray(points.T)
    labels = np.square(coordinates - centres[:, :, None]).sum(axis=1).argmin(axis=0)
    return np.concatenate(
        [
            _compute_weighted_moments(labels == cluster, coordinates)
            for cluster in range(len(centres))
        ]
    )


def _compute_weighted_moments(
    shares: np.ndarray, coordinates: np.ndarray
) -> np.ndarray:
    weighted = coordinates * shares
    return np.concatenate(
        [[shares.sum()], weighted.sum(axis=1), (weighted @ coordinates.T).ravel()]
    )
