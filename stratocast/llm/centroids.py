"""Centroid clustering of embeddings over subvector dictionaries.

Components are turned into whole numbers on a fixed grid, so all sums and
distances are exact and a rerun gives the same clusters.  The vectors are
stored once, in chunks: each chunk cuts its vectors into blocks of
neighbouring dimensions and keeps, per block, a dictionary of the distinct
subvectors and a two-byte code for every vector.  A round then computes the
distances of the dictionaries' entries to the centroids and adds them up by
code, instead of computing them for every vector.

A chunk holds at most 65,536 vectors, so a code always fits and memory is
bounded whatever the values are.  Between rounds only the sums per cluster
and dimension leave the tasks.

Vectors are left out if they are null, have another number of components, or
have a null, NaN or infinite one.  Components beyond ``LIMIT`` grid steps
count as that limit, which keeps distances within 64 bits.  Repeated ids are
vectors of their own; a null ``vec_id`` is clustered but never starts a
centroid unless there are too few others.  With fewer vectors than clusters
there are fewer centroids, and without any the result is empty.  Other columns
are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import run_folder

DIMENSIONS = 64
STEPS_PER_UNIT = 64
LIMIT = 1 << 27
CLUSTERS = 16
ROUNDS = 3
SEED = 1
# Dimensions per dictionary, and vectors per chunk: a code must fit two bytes.
BLOCK = 2
CHUNK = 1 << 16

ENCODED = "ids array<long>, sizes array<int>, words binary, codes binary"


def on_grid(embeddings: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """``vec_id`` and ``v``, the components as whole numbers of grid steps; unusable vectors are left out."""
    usable = (F.size("embedding") == dimensions) & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    )
    bound = F.lit(float(LIMIT))
    step = lambda x: F.greatest(-bound, F.least(bound, x.cast("double") * STEPS_PER_UNIT))
    return embeddings.where(F.coalesce(usable, F.lit(False))).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.transform("embedding", lambda x: F.floor(step(x)).cast("int")).alias("v")
    )


def encode_chunk(ids: list, vectors: np.ndarray) -> dict:
    """The distinct subvectors of every block, and each vector's code in each block."""
    words, codes = [], []
    for start in range(0, vectors.shape[1], BLOCK):
        word, code = np.unique(vectors[:, start : start + BLOCK], axis=0, return_inverse=True)
        words.append(word)
        codes.append(code.reshape(-1).astype(np.uint16))
    return {
        "ids": ids,
        "sizes": [len(w) for w in words],
        "words": b"".join(w.astype(np.int32).tobytes() for w in words),
        "codes": np.stack(codes).tobytes(),
    }


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        [("ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int32())), ("words", pa.binary()), ("codes", pa.binary())]
    )
    ids: list = []
    parts: list[np.ndarray] = []

    def full() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([encode_chunk(ids, np.concatenate(parts))], schema)

    for batch in batches:
        for at in range(0, batch.num_rows, CHUNK):
            part = batch.slice(at, CHUNK)
            if ids and len(ids) + part.num_rows > CHUNK:
                yield full()
                ids, parts = [], []
            ids = ids + part.column(0).to_pylist()
            parts.append(part.column(1).flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, -1))
    if ids:
        yield full()


class Chunk:
    """A stored chunk: per block its dictionary and its codes."""

    def __init__(self, row: dict, dimensions: int):
        self.ids = row["ids"]
        codes = np.frombuffer(row["codes"], np.uint16).reshape(len(row["sizes"]), -1)
        values = np.frombuffer(row["words"], np.int32).astype(np.int64)
        self.blocks = []
        at = 0
        for start, size, code in zip(range(0, dimensions, BLOCK), row["sizes"], codes):
            width = min(BLOCK, dimensions - start)
            self.blocks.append((start, values[at : at + size * width].reshape(size, width), code))
            at += size * width

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The cluster and squared distance of every vector; of equally near centroids the first."""
        total = np.zeros((len(self.ids), len(centroids)), np.int64)
        for start, words, code in self.blocks:
            apart = words[:, None, :] - centroids[None, :, start : start + words.shape[1]]
            total += (apart * apart).sum(axis=2)[code]
        cluster = total.argmin(axis=1)
        return cluster, total[np.arange(len(total)), cluster]

    def add_sums(self, cluster: np.ndarray, sums: np.ndarray) -> None:
        """Add the vectors to the component sums of their clusters, by how often a cluster has each subvector."""
        for start, words, code in self.blocks:
            times = np.bincount(cluster * len(words) + code, minlength=len(sums) * len(words))
            sums[:, start : start + words.shape[1]] += times.reshape(len(sums), -1) @ words


def _chunks(batches: Iterator[pa.RecordBatch], dimensions: int) -> Iterator[Chunk]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield Chunk(batch.slice(i, 1).to_pylist()[0], dimensions)


def moved(encoded: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: each the floor of its vectors' mean, empty ones where they were."""
    count, dimensions = centroids.shape

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, sizes = np.zeros((count, dimensions), np.int64), np.zeros(count, np.int64)
        for chunk in _chunks(batches, dimensions):
            cluster, _ = chunk.nearest(centroids)
            chunk.add_sums(cluster, sums)
            sizes += np.bincount(cluster, minlength=count)
        at = np.repeat(np.arange(count), dimensions)
        columns = [at, np.tile(np.arange(dimensions), count), sums.reshape(-1), np.repeat(sizes, dimensions)]
        keep = columns[3] > 0
        yield pa.record_batch([pa.array(c[keep]) for c in columns], ["cluster", "dimension", "total", "n"])

    totals = encoded.mapInArrow(summed, "cluster long, dimension long, total long, n long").groupBy("cluster", "dimension")
    out = centroids.copy()
    # One row per cluster and dimension comes to the driver, however many vectors there are.
    for r in totals.agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n")).collect():
        out[r.cluster, r.dimension] = int(r.total) // r.n
    return out


def cluster(
    embeddings: DataFrame,
    clusters: int = CLUSTERS,
    rounds: int = ROUNDS,
    dimensions: int = DIMENSIONS,
    seed: int = SEED,
) -> DataFrame:
    """``vec_id``, ``cluster``, ``distance``, ``cluster_inertia``, ``inertia`` and ``centroid_sha256`` per vector.

    The first centroids are the vectors with the smallest SHA-256 of
    ``<seed>:<vec_id>``.  ``distance`` is squared; the inertias are its sums
    over the vector's cluster and over all.  The checksum is that of the final
    centroid's components as decimal numbers joined by commas.
    """
    spark = embeddings.sparkSession
    vectors = on_grid(embeddings, dimensions)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(order.asc_nulls_last(), "v").limit(clusters).collect()
    centroids = np.array([r.v for r in first], np.int64).reshape(-1, dimensions)

    folder = run_folder(spark, "clusters")
    vectors.mapInArrow(_encode, ENCODED).write.parquet(f"{folder}/encoded")
    encoded = spark.read.schema(ENCODED).parquet(f"{folder}/encoded")
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved(encoded, centroids)

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches, dimensions):
            near, distance = chunk.nearest(centroids)
            yield pa.record_batch(
                [pa.array(chunk.ids, pa.int64()), pa.array(near.astype(np.int32)), pa.array(distance)],
                ["vec_id", "cluster", "distance"],
            )

    schema = "vec_id long, cluster int, distance long"
    encoded.mapInArrow(assigned, schema).write.parquet(f"{folder}/assigned")
    members = spark.read.schema(schema).parquet(f"{folder}/assigned")
    inertia = {r.cluster: r.total for r in members.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    facts = [
        (i, inertia[i], sum(inertia.values()), hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest())
        for i, c in enumerate(centroids)
        if i in inertia
    ]
    # One row per cluster.
    table = spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return members.join(F.broadcast(table), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
