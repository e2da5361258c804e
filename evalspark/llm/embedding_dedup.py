"""Near-duplicate embeddings: every pair of vectors within the range is found.

Equal vectors are collapsed first. The others are dealt to cells around cluster
centres, and cells to blocks of limited size. Two blocks are compared, in a task
of their own, unless the angle between their centres shows that no vector of one
can be within the range of a vector of the other. Single precision decides the
clear cases, and double precision those near the limit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evalspark.llm.common import corpus_table, map_batches, ship_package, written
from evalspark.llm.components import connected_components
from evalspark.llm.vector_graph import smallest_reachable

COSINE = 0.95
BLOCKS = 8
LEAST_BLOCK_ROWS = 2048
BLOCK_BYTES = 16_000_000
CELLS = 256
SAMPLED_ROWS = 4096
COMPARED_AT_ONCE = 4_000_000


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Unit vectors in double precision, one row per list."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def cluster_centres(sample: np.ndarray, k: int, rounds: int = 4) -> np.ndarray:
    """Centres of ``k`` clusters of unit vectors, from evenly spread starting rows."""
    centres = sample[np.linspace(0, len(sample) - 1, k).astype(int)]
    for _ in range(rounds):
        owner = (sample @ centres.T).argmax(axis=1)
        total = np.zeros_like(centres)
        np.add.at(total, owner, sample)
        norm = np.linalg.norm(total, axis=1, keepdims=True)
        centres = np.where(norm > 1e-9, total / np.maximum(norm, 1e-9), centres)
    return centres


def cells_in_reach(centres: np.ndarray, widest: np.ndarray, least: float) -> np.ndarray:
    """Whether two cells can hold vectors with cosine ``least``; ``widest`` is each cell's largest angle to its centre."""
    between = np.arccos(np.clip(centres @ centres.T, -1, 1))
    return between <= widest[:, None] + widest + np.arccos(least) + 1e-6


def paired_blocks(nodes: DataFrame, least: float) -> DataFrame:
    """Rows (pair, block, node, copies, vector): each of ``nodes`` once for every pair of blocks it is compared in."""
    spark = nodes.sparkSession
    n, width = nodes.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))).first()
    size = max(LEAST_BLOCK_ROWS, min(-(-n // BLOCKS), BLOCK_BYTES // (4 * width)))
    drawn = F.pmod(F.xxhash64("node"), F.lit(1_000_000)) < int(1_000_000 * min(1, SAMPLED_ROWS / max(1, n)))
    sample = nodes.where(drawn).orderBy("node").select("vector").toArrow()["vector"]
    centres = cluster_centres(matrix(sample), min(CELLS, max(1, n // size), len(sample))) if len(sample) else np.ones((1, width)) / width**0.5

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                likeness = matrix(batch.column(2)) @ centres.T
                angle = np.arccos(np.clip(likeness.max(axis=1), -1, 1))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(likeness.argmax(axis=1)), pa.array(angle), *batch.columns], ["cell", "angle", "node", "copies", "vector"]
                )

    placed = map_batches(nodes.select("node", "copies", "vector"), place, "cell long, angle double, node long, copies long, vector array<float>")
    placed = written(placed, "cells")
    parts, widest = np.ones(len(centres), np.int64), np.zeros(len(centres))
    for row in placed.groupBy("cell").agg(F.count("*").alias("rows"), F.max("angle").alias("angle")).collect():
        parts[row["cell"]], widest[row["cell"]] = -(-row["rows"] // size), row["angle"]
    cell = np.repeat(np.arange(len(centres)), parts)
    one, other = np.nonzero(np.triu(cells_in_reach(centres, widest, least)[np.ix_(cell, cell)]))
    apart = np.flatnonzero(one != other)
    pairs = pa.table({"block": np.concatenate([one, other[apart]]), "pair": np.concatenate([np.arange(len(one)), apart])})
    of_cell = lambda values: F.get(F.array(*[F.lit(int(x)) for x in values]), F.col("cell").cast("int"))
    block = of_cell(np.cumsum(parts) - parts) + F.pmod(F.xxhash64("node", F.lit(1)), of_cell(parts))
    rows = placed.select(block.cast("long").alias("block"), "node", "copies", "vector")
    return rows.join(F.broadcast(spark.createDataFrame(pairs)), "block").select("pair", "block", "node", "copies", "vector")


def joined(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Component labels after each of ``a`` is linked to its partner in ``b``."""
    ends, at = np.unique(np.concatenate([label[a], label[b]]), return_inverse=True)
    new = np.arange(len(label))
    new[ends] = ends[smallest_reachable(at.reshape(2, -1).T, len(ends))]
    return new[label]


def _compare(least: float):
    def compare(pair: pa.Table) -> pa.Table:
        block, exact = pair["block"].to_numpy(), matrix(pair["vector"])
        copies, vectors = pair["copies"].to_numpy().astype(np.float64), exact.astype(np.float32)
        rows, columns = np.flatnonzero(block == block.min()), np.flatnonzero(block == block.max())
        within = block.min() == block.max()
        unsure = (exact.shape[1] + 4) * 2.0**-23
        n, label = np.zeros(len(block)), np.arange(len(block))
        against = vectors[columns].T
        step = max(1, COMPARED_AT_ONCE // len(columns))
        for k in range(0, len(rows), step):
            part = rows[k : k + step]
            likeness = vectors[part] @ against
            if within:
                likeness[np.arange(len(part)), np.arange(k, k + len(part))] = -2
            linked = likeness >= least - unsure
            r, c = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
            if not len(r):
                continue
            a, b, linked = part[r], columns[c], linked[np.ix_(r, c)]
            i, j = np.nonzero(linked & (likeness[np.ix_(r, c)] < least + unsure))
            for s in range(0, len(i), 100_000):
                x, y = i[s : s + 100_000], j[s : s + 100_000]
                linked[x, y] = np.einsum("ij,ij->i", exact[a[x]], exact[b[y]]) >= least
            n[a] += linked @ copies[b]
            if not within:
                n[b] += copies[a] @ linked
            # One link of each vector first: in a large group that leaves few others to join.
            x, y = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
            label = joined(label, np.append(a[x], a[linked.argmax(axis=0)[y]]), np.append(b[linked.argmax(axis=1)[x]], b[y]))
            i, j = np.nonzero(linked & (label[a][:, None] != label[b]))
            label = joined(label, a[i], b[j])
        found, nodes = np.flatnonzero(n), pair["node"].to_numpy()
        return pa.table({"node": nodes[found], "n": n[found].astype(np.int64), "root": nodes[label[found]]})

    return compare


def similar_vectors(nodes: DataFrame, least: float = COSINE) -> DataFrame:
    """For each of ``nodes`` (node, vector, copies) with links: ``n``, the rows linked to it, and ``root``, one that it reaches.

    A node comes once for each pair of blocks that links it.
    """
    ship_package(nodes.sparkSession)
    return paired_blocks(nodes, least).groupBy("pair").applyInArrow(_compare(least), "node long, n long, root long")


def usable(vector: Column) -> Column:
    """True for a vector with a direction: not null or zero, and all components finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_vectors(
    table: DataFrame, least: float = COSINE, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """Links and component of every vector: vec_id, n_links, component_id and kept.

    Two vectors are linked if their cosine is ``least`` or more. A vector
    without a direction, or with a null id, links with nothing. Vectors must
    have the same length. An empty table gives an empty result.
    """
    vector = F.col(vector_column).cast("array<float>")
    rows = written(table.select(F.col(id_column).cast("long").alias("vec_id"), vector.alias("vector")), "vectors")
    known = usable(F.col("vector")) & F.col("vec_id").isNotNull()
    nodes = written(
        rows.where(known).groupBy("vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "nodes"
    )
    found = written(similar_vectors(nodes, least), "similar")
    counts = found.groupBy("node").agg(F.sum("n").alias("n"))
    roots = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    results = written(
        nodes.join(counts, "node", "left")
        .join(roots, "node", "left")
        .select("vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id")),
        "results",
    )
    linked = rows.where(known).join(results, "vector").select("vec_id", "n_links", "component_id")
    alone = rows.where(~known).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def document_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate links among all embeddings."""
    return near_vectors(corpus_table(spark, folder, "embeddings"))
