"""Clustering of vectors around centroids, in exact whole numbers, with most distances ruled out beforehand.

All vectors are turned so that their first coordinates hold most of what sets them apart. Each is stored with these few
coordinates and the length of the rest. The distance in the few coordinates, plus the squared difference of the two
lengths, is never more than the true distance; so only centroids for which this bound is low need to be compared in full.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.stored import stored

#: Components are multiplied by this and rounded down.
SCALE = 256

#: Components must lie below this, so that squared distances of up to 64 components fit into 64 bits.
LARGEST = 2.0**19

#: Share of the squared lengths by which rounding may raise a bound above the true distance.
ROUNDING = 1e-5


@dataclass
class Rotation:
    """The mean of the vectors and the directions in which they spread most, as columns."""

    mean: np.ndarray
    axes: np.ndarray

    def project(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The leading coordinates and the length of what they leave out."""
        centred = vectors - self.mean
        lead = centred @ self.axes
        rest = np.einsum("ij,ij->i", centred, centred) - np.einsum("ij,ij->i", lead, lead)
        return lead, np.sqrt(np.maximum(rest, 0))


@dataclass
class Clusters:
    """`assigned` has the key, `cluster` and `distance` of every vector; `centroids` the final centroids as whole numbers."""

    assigned: DataFrame
    centroids: np.ndarray


def nearest(
    vectors: np.ndarray, lead: np.ndarray, rest: np.ndarray, centroids: np.ndarray, rotation: Rotation
) -> tuple[np.ndarray, np.ndarray, int]:
    """The nearest centroid of each vector (the first of equals), its squared distance, and how many were compared in full."""
    centre_lead, centre_rest = rotation.project(centroids)
    lengths = np.einsum("ij,ij->i", lead, lead)[:, None] + np.einsum("ij,ij->i", centre_lead, centre_lead)
    bound = lengths - 2 * lead @ centre_lead.T + (rest[:, None] - centre_rest) ** 2
    bound -= ROUNDING * (lengths + rest[:, None] ** 2 + centre_rest**2 + 1)
    likely = bound.argmin(axis=1)
    step = vectors - centroids[likely]
    least = np.einsum("ij,ij->i", step, step)
    distance = np.full(bound.shape, np.iinfo("int64").max)
    distance[np.arange(len(vectors)), likely] = least
    open_ = bound <= least[:, None]
    open_[np.arange(len(vectors)), likely] = False
    for centroid in range(len(centroids)):
        rows = np.flatnonzero(open_[:, centroid])
        step = vectors[rows] - centroids[centroid]
        distance[rows, centroid] = np.einsum("ij,ij->i", step, step)
    cluster = distance.argmin(axis=1)
    return cluster, distance[np.arange(len(vectors)), cluster], len(vectors) + int(open_.sum())


def _usable(vector: Column, dims: int) -> Column:
    return (F.size(vector) == dims) & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < LARGEST))


def _table(column: pa.Array, kind: str, width: int) -> np.ndarray:
    """One row of numbers for each value of a binary column."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(-1, width)


def _sums(rows: DataFrame, by: str, width: int) -> list:
    """For each value of `by`: the number of vectors and the sums of their components, from those of the tasks."""
    columns = [F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(width)]
    return rows.groupBy(by).agg(F.sum("n").alias("n"), *columns).collect()


def _rotation(whole: DataFrame, dims: int, leading: int) -> Rotation:
    """The principal directions of all vectors, from their sums and the sums of their products."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros((dims + 1, dims)), 0
        for batch in batches:
            vectors = _table(batch.column("vector"), "<i4", dims).astype("float64")
            total[:dims] += vectors.T @ vectors
            total[dims] += vectors.sum(axis=0)
            n += len(vectors)
        yield pa.RecordBatch.from_pydict({"line": range(dims + 1), "n": [n] * (dims + 1), "sums": total.tolist()})

    sums = np.zeros((dims + 1, dims))
    n = 1
    for row in _sums(whole.mapInArrow(multiply, "line long, n long, sums array<double>"), "line", dims):
        n, sums[row[0]] = max(row[1], 1), row[2:]
    mean = sums[dims] / n
    axes = np.linalg.eigh(sums[:dims] / n - np.outer(mean, mean))[1]
    return Rotation(mean, np.ascontiguousarray(axes[:, ::-1][:, :leading]))


def cluster_vectors(
    vectors: DataFrame, k: int = 40, rounds: int = 5, seed: int = 2, dims: int = 64, leading: int = 16,
    key: str = "vec_id", vector: str = "embedding",
) -> Clusters:
    """Assign every vector to the nearest of `k` centroids, which start as vectors drawn by a hash of seed and key.

    Components count as floor(256 * x). Each round assigns all vectors (equally near centroids: the first) and moves every
    centroid that has any to their mean, rounded down; the others stay. Then all vectors are assigned once more.

    Vectors with another number of components than `dims`, or with one that is null, not a number or at least 2**19 in
    size, are left out. Rows with the same key are vectors of their own; those with a null key never start a centroid.
    With fewer than `k` vectors there are fewer centroids; without any, the result is empty. Other columns are left out.

    Only sums over clusters come to the driver, never vectors, except the first `k`.
    """
    numbers = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("int"))
    kept = vectors.where(_usable(F.col(vector), dims)).select(F.col(key).alias("key"), numbers.alias("numbers"))
    kind = kept.schema["key"].dataType.simpleString()

    def to_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = batch.column("numbers").flatten().to_numpy(zero_copy_only=False).astype("<i4").reshape(-1, dims)
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(map(bytes, table), "binary")], ["key", "vector"])

    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("key").cast("string")), 256)
    first = kept.where("key is not null").orderBy(draw, "numbers").limit(k).collect()
    centroids = np.array([row["numbers"] for row in first], "int64").reshape(-1, dims)

    whole = kept.mapInArrow(to_bytes, f"key {kind}, vector binary")
    rotation = _rotation(whole, dims, leading)

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lead, rest = rotation.project(_table(batch.column("vector"), "<i4", dims))
            leads = pa.array(map(bytes, lead.astype("<f4")), "binary")
            yield pa.RecordBatch.from_arrays([*batch.columns, leads, pa.array(rest)], ["key", "vector", "lead", "rest"])

    turned = stored(whole.mapInArrow(turn, f"key {kind}, vector binary, lead binary, rest double"), "turned-vectors")

    def assign(now: np.ndarray) -> Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray, np.ndarray]]:
        def of(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            numbers = _table(batch.column("vector"), "<i4", dims).astype("int64")
            lead = _table(batch.column("lead"), "<f4", rotation.axes.shape[1]).astype("float64")
            return numbers, *nearest(numbers, lead, batch.column("rest").to_numpy(), now, rotation)[:2]

        return of

    def sums_with(now: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        assigned = assign(now)

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums, n = np.zeros(now.shape, "int64"), np.zeros(len(now), "int64")
            for batch in batches:
                if batch.num_rows:
                    numbers, cluster, _ = assigned(batch)
                    np.add.at(sums, cluster, numbers)
                    n += np.bincount(cluster, minlength=len(now))
            some = np.flatnonzero(n)
            columns = [pa.array(some, "int64"), pa.array(n[some], "int64"), pa.array(sums[some].tolist(), pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["cluster", "n", "sums"])

        return add_up

    for _ in range(rounds):
        moved = centroids.copy()
        for row in _sums(turned.mapInArrow(sums_with(centroids), "cluster long, n long, sums array<long>"), "cluster", dims):
            moved[row[0]] = [total // row[1] for total in row[2:]]
        centroids = moved

    def last(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        assigned = assign(centroids)
        for batch in batches:
            if batch.num_rows:
                _, cluster, distance = assigned(batch)
                columns = [batch.column("key"), pa.array(cluster, "int32"), pa.array(distance, "int64")]
                yield pa.RecordBatch.from_arrays(columns, ["key", "cluster", "distance"])

    found = stored(turned.mapInArrow(last, f"key {kind}, cluster int, distance long"), "clusters")
    return Clusters(found.withColumnRenamed("key", key), centroids)
