"""The nearest rows of every row by whole-number measures, exactly.

Rows are packed into blocks of bounded size, and every block meets every other one. A task does
this for a few blocks with many others, as matrix products, and returns only the nearest of all
it has met. So a row is shuffled a few times rather than once per block, and a task holds a few
blocks at once, whatever the number of rows. The comparisons still grow with its square.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchday.session import freeze

#: Rows of a block, and rows whose distances to a block are held at once.
BLOCK, AT_ONCE = 4000, 125
#: Blocks whose neighbours a task looks for, and blocks that it looks through, at most.
OWN, OTHERS = 16, 128
#: Tasks among which few blocks are dealt out.
TASKS = 48
#: More than any distance.
FARTHEST = 1 << 49

FOUND = "id bigint, other bigint, distance bigint"


class _Search:
    """The ``count`` nearest rows, among those met so far, of each row of a block; of equally near
    ones those of least id."""

    def __init__(self, ids: np.ndarray, measures: np.ndarray, count: int):
        self.ids, self.measures, self.count = ids, measures, count
        self.row, self.distance, self.other = (np.empty(0, np.int64) for _ in range(3))
        self.farthest = np.full(len(ids), float(FARTHEST))

    def meet(self, ids: np.ndarray, measures: np.ndarray, same: bool) -> None:
        """Goes through a block, sorted by id; ``same`` tells that it is the one searched for."""
        x, y = self.measures, measures
        x_square, y_square = (x * x).sum(axis=1, keepdims=True), (y * y).sum(axis=1, keepdims=True)
        # One product gives x² - 2xy + y²; 32 bits hold every sum exactly if the measures are small.
        exact = np.float32 if 4 * (x_square.max() + y_square.max()) < 1 << 24 else np.float64
        x = np.hstack([x, x_square, np.ones_like(x_square)]).astype(exact)
        y = np.hstack([-2 * y, np.ones_like(y_square), y_square]).astype(exact).T
        farthest = self.farthest.astype(exact)[:, None]
        found = [(self.row, self.distance, self.other)]
        for at in range(0, len(x), AT_ONCE):
            distance = x[at : at + AT_ONCE] @ y
            if same:
                own = np.arange(len(distance))
                distance[own, at + own] = np.inf
            near = distance <= farthest[at : at + AT_ONCE]
            if np.count_nonzero(near) > 4 * self.count * len(near) and len(ids) > self.count:
                # The place in id order breaks ties, so that every entry of a row is different.
                order = np.where(near, distance, FARTHEST).astype(np.int64) * len(ids) + np.arange(len(ids))
                chosen = np.argpartition(order, self.count - 1, axis=1)[:, : self.count]
                row = np.repeat(np.arange(len(near)), self.count)
                column = chosen.ravel()
                row, column = row[near[row, column]], column[near[row, column]]
            else:
                row, column = np.divmod(np.flatnonzero(near), len(ids))
            found.append((at + row, distance[row, column].astype(np.int64), ids[column]))
        row, distance, other = (np.concatenate(v) for v in zip(*found, strict=True))
        order = np.lexsort((other, distance, row))
        row, distance, other = row[order], distance[order], other[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        self.farthest[row[place == self.count - 1]] = distance[place == self.count - 1]
        kept = place < self.count
        self.row, self.distance, self.other = row[kept], distance[kept], other[kept]

    def result(self) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(v) for v in (self.ids[self.row], self.other, self.distance)], ["id", "other", "distance"])


def _block(ids: pa.ListScalar, measures: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
    return ids.values.to_numpy(), measures.values.to_numpy().astype(np.float64).reshape(len(ids.values), -1)


def nearest_rows(rows: DataFrame, count: int) -> DataFrame:
    """``rows(id bigint, measures array<int>)``, each id once, to ``(id, rank, other, distance)``:
    the ``count`` nearest other rows of each, by the sum of squared differences, then by id. All
    arrays have the same length and no nulls; distances are exact below 2^49."""

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, current = None, None
        for batch in batches:
            for own, ids, measures, other, other_ids, other_measures in zip(*batch.columns, strict=True):
                if own != block:
                    if current:
                        yield current.result()
                    block, current = own, _Search(*_block(ids, measures), count)
                current.meet(*_block(other_ids, other_measures), same=own == other)
        if current:
            yield current.result()

    rows = freeze(rows, "neighbours")
    blocks = -(-rows.count() // BLOCK) or 1
    together = F.sort_array(F.collect_list(F.struct("id", "measures"))).alias("rows")
    packed = rows.groupBy(F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block")).agg(together)
    packed = freeze(packed.select("block", F.col("rows.id").alias("ids"), F.flatten("rows.measures").alias("measures")), "neighbours")
    # Each task joins a part of one side with a part of the other, and reads both from where they are.
    own = packed.repartition(max(-(-blocks // OWN), min(blocks, TASKS)))
    others = packed.repartition(-(-blocks // OTHERS)).hint("shuffle_replicate_nl")
    met = own.crossJoin(others.toDF("other_block", "other_ids", "other_measures")).mapInArrow(search, FOUND)
    rank = F.row_number().over(Window.partitionBy("id").orderBy("distance", "other"))
    return met.withColumn("rank", rank).where(F.col("rank") <= count).select("id", "rank", "other", "distance")
