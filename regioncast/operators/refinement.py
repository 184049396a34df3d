"""Refines region centres on all trips without going through all trips at every step.

Trips are summed once into small map cells. At each step a cell that lies wholly nearer to one centre than to any other moves as one
sum. Only the trips of cells that a border between regions crosses, at this step or the one before, are looked at one by one. Steps
and centres are those of plain k-means refinement.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regioncast.operators import regions

CELL_DEGREES = 0.001
#: How much nearer (in squared z-distance) the own centre must be for a cell to count as wholly inside its region.
SAFE = 1e-9


def cell_sums(trips: DataFrame) -> DataFrame:
    """Per map cell its trips, the sums of their points and the box that holds them."""
    return trips.groupBy("cell").agg(
        F.count("*").alias("n"), F.sum("z_lon").alias("x"), F.sum("z_lat").alias("y"),
        F.min("z_lon").alias("x0"), F.max("z_lon").alias("x1"), F.min("z_lat").alias("y0"), F.max("z_lat").alias("y1"))


def owners(cells: dict[str, np.ndarray], centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The centre nearest to the middle of each cell, and by how much it is nearer than any other to the cell's worst point."""
    middle = np.stack([cells["x0"] + cells["x1"], cells["y0"] + cells["y1"]], axis=1) / 2
    own, lead = np.empty(len(middle), np.int64), np.empty(len(middle))
    norms = (centres ** 2).sum(axis=1)
    for low in range(0, len(middle), 4096):
        part = slice(low, low + 4096)
        own[part] = np.argmin(((middle[part, None] - centres) ** 2).sum(axis=2), axis=1)
        apart = centres[own[part], None] - centres
        # The difference of two squared distances is linear in the point, so it is largest at a corner of the box.
        worst = norms[own[part], None] - norms
        for axis, (least, most) in enumerate((("x0", "x1"), ("y0", "y1"))):
            worst = worst + np.maximum(-2 * cells[least][part, None] * apart[:, :, axis], -2 * cells[most][part, None] * apart[:, :, axis])
        worst[np.arange(len(worst)), own[part]] = -np.inf
        lead[part] = -worst.max(axis=1)
    return own, lead


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Position of each point's nearest centre; of equally near ones the first."""
    out = np.empty(len(points), np.int64)
    step = max(1, (1 << 17) // len(centres))
    for low in range(0, len(points), step):
        x, y = points[low:low + step].T
        out[low:low + step] = np.argmin((x[:, None] - centres[:, 0]) ** 2 + (y[:, None] - centres[:, 1]) ** 2, axis=1)
    return out


def _sums_by_trip(trips: DataFrame, centres: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Trips, sums of both coordinates and trips that changed region, per centre, over single trips.

    Every task sends one row, so no shuffle is needed.
    """
    def add(batches):
        total = np.zeros((len(centres), 4))
        for batch in batches:
            points = np.stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()], axis=1)
            label = _nearest(points, centres)
            moved = label != _nearest(points, before)
            total += np.stack([np.bincount(label, w, len(centres)) for w in (np.ones(len(label)), *points.T, moved)], axis=1)
        yield pa.RecordBatch.from_pydict({"total": pa.array([total.ravel()])})

    parts = trips.select("z_lon", "z_lat").mapInArrow(add, "total array<double>").collect()
    return sum((np.array(r.total) for r in parts), np.zeros(len(centres) * 4)).reshape(-1, 4)


def by_cell(trips: DataFrame, scaler: DataFrame, cell_degrees: float = CELL_DEGREES) -> DataFrame:
    """The standardised pickup points of ``trips`` with the map cell that each lies in."""
    column, row = (F.floor(F.col(c) / F.lit(cell_degrees)) for c in regions.POINT_COLUMNS)
    return regions.standardized(trips.select(*regions.POINT_COLUMNS), scaler).select((column * (1 << 32) + row).alias("cell"), "z_lon", "z_lat")


def settle(points: DataFrame, table: pd.DataFrame, now: np.ndarray, max_steps: int, tol: float | None = None) -> tuple[np.ndarray, np.ndarray, int, float]:
    """Steps of k-means from the centres ``now`` over ``points``, whose ``cell_sums`` are ``table``.

    Stops when a step changes no trip's region, after ``max_steps`` steps or, with ``tol``, once no centre moves farther than that.
    Returns the centres, their trips, the steps, and the cost of the last assignment less the points' sum of squares, which is the
    same for all centres.
    """
    spark = points.sparkSession
    cells = {c: table[c].to_numpy() for c in table.columns}
    before, owned_before = now, None
    counts, steps, cost = np.zeros(len(now)), 0, 0.0
    while steps < max_steps:
        steps += 1
        own, lead = owners(cells, now)
        open_ = lead < SAFE if owned_before is None else (lead < SAFE) | (owned_before[1] < SAFE)
        crossed = spark.createDataFrame(table.loc[open_, ["cell"]], "cell long")
        total = _sums_by_trip(points.join(F.broadcast(crossed), "cell"), now, before)
        whole = ~open_
        moved = np.zeros(len(table)) if owned_before is None else np.where(own != owned_before[0], cells["n"], 0)
        total += np.stack([np.bincount(own[whole], w[whole], len(now)) for w in (cells["n"], cells["x"], cells["y"], moved)], axis=1)
        counts, sums = total[:, 0], total[:, 1:3]
        cost = float((counts * (now ** 2).sum(axis=1) - 2 * (now * sums).sum(axis=1)).sum())
        if owned_before is not None and total[:, 3].sum() == 0:
            break
        before, owned_before = now, (own, lead)
        now = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], now)
        if tol is not None and np.hypot(*(now - before).T).max() <= tol:
            break
    return now, counts, steps, cost


def refine_centres(trips: DataFrame, centres: DataFrame, scaler: DataFrame, max_steps: int = 100, cell_degrees: float = CELL_DEGREES) -> DataFrame:
    """Alternate between giving each trip to its nearest centre and moving each centre to the mean of its trips.

    Stops when a step changes no trip's region, or after ``max_steps`` steps. Region ids stay; a centre without trips stays put; a trip
    between equally near centres goes to the lower id. Cells are bounded by the area that the trips cover, not by their number.

    Returns region, center_lon, center_lat, the trips of the last assignment, and steps.
    """
    points = by_cell(trips, scaler, cell_degrees).persist(StorageLevel.MEMORY_AND_DISK)
    start = regions.centres_in_z(centres, scaler)
    now, counts, steps, _ = settle(points, cell_sums(points).toPandas(), np.array([c[1:] for c in start], float), max_steps)
    points.unpersist()
    degrees = regions.degrees(now.tolist(), scaler)
    rows = [(region, float(lon), float(lat), int(n), steps) for (region, _, _), (lon, lat), n in zip(start, degrees, counts.tolist(), strict=True)]
    return trips.sparkSession.createDataFrame(rows, "region int, center_lon double, center_lat double, trips bigint, steps int")
