"""Approximate nearest neighbours by cosine, from small-world graphs.

The distinct vectors are dealt over shards of bounded size. Each shard holds a
hierarchical navigable small-world graph: every level keeps a sixteenth of the
nodes below it, and a node's links are one row of a flat array. A query walks
down the levels of every shard; the shards' results are then merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from pitwall.llm.tables import stored

SHARD = 4096  # vectors of a shard, on average
LINKS = 16  # of a node on the upper levels; twice as many on the lowest
BEAM = 96  # nodes that a search keeps on the lowest level
QUERIES = 512  # of a block that is searched together


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Directions; scaled by the largest component first, so that no square overflows."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def _links(unit: np.ndarray, nodes: np.ndarray, most: int) -> np.ndarray:
    """Links of the given nodes among themselves, -1 where a node has fewer than ``most``.

    Of its nearest nodes one is linked unless an already linked one is nearer
    to it, which leaves links in all directions. The rest fills up by nearness,
    and each node also links back to those that chose it first.
    """
    own, found = unit[nodes], np.full((len(nodes), most), -1, np.int32)
    near = min(3 * most, len(nodes) - 1)
    if near < 1:
        return found
    forward = most - most // 4
    back: list[list[int]] = [[] for _ in nodes]
    for first in range(0, len(nodes), 256):
        rows = np.arange(first, min(first + 256, len(nodes)))
        close = own[rows] @ own.T
        close[np.arange(len(rows)), rows] = -2
        part = np.argpartition(-close, near - 1, axis=1)[:, :near]
        value = np.take_along_axis(close, part, 1)
        order = np.argsort(-value, axis=1, kind="stable")
        part, value = np.take_along_axis(part, order, 1), np.take_along_axis(value, order, 1)
        between = own[part] @ own[part].transpose(0, 2, 1)
        chosen = np.zeros(part.shape, bool)
        for k in range(near):
            hidden = (chosen & (between[:, k] > value[:, k : k + 1])).any(axis=1)
            chosen[:, k] = ~hidden & (chosen.sum(axis=1) < forward)
        rank = np.argsort(~chosen, axis=1, kind="stable")[:, :forward]
        picked = np.take_along_axis(part, rank, 1)
        found[rows, : picked.shape[1]] = nodes[picked]
        for row, to in zip(rows, picked):
            for k in to[: most // 4]:
                back[k].append(row)
    for row, sources in enumerate(back):
        extra = [s for s in sources if nodes[s] not in found[row]][: most - forward]
        found[row, forward : forward + len(extra)] = nodes[extra] if extra else []
    return found


def build_graph(vectors: np.ndarray) -> list[np.ndarray]:
    """Flat link arrays from the lowest level up; level k holds every node divisible by LINKS**k.

    The highest level has at most LINKS nodes.
    """
    unit, levels, step = _unit(vectors), [], 1
    while step == 1 or len(nodes) > LINKS:
        nodes = np.arange(0, len(unit), step)
        levels.append(_links(unit, nodes, LINKS if levels else 2 * LINKS))
        step *= LINKS
    return levels


def search_graph(unit: np.ndarray, levels: list[np.ndarray], queries: np.ndarray, beam: int = BEAM) -> np.ndarray:
    """Nodes found for each query (unit vectors), nearest first; -1 fills short rows.

    A search starts from all nodes of the highest level: a large group of near
    copies may have no link that leads out of it.
    """
    rows = np.arange(len(queries))[:, None]
    found = np.tile(np.arange(0, len(unit), LINKS ** (len(levels) - 1)), (len(queries), 1))
    for level in range(len(levels) - 1, -1, -1):
        width = beam if level == 0 else 3 * LINKS
        seen = np.zeros((len(queries), len(unit) + 1), bool)
        seen[:, -1] = True
        seen[rows, found] = True
        value = np.einsum("qkd,qd->qk", unit[found], queries)
        value[found < 0] = -3
        open_ = found >= 0
        while open_.any():
            # Each query follows the links of its four nearest nodes not yet visited.
            pick = np.argsort(np.where(open_, -value, 9), axis=1, kind="stable")[:, :4]
            live = np.take_along_axis(open_, pick, 1)
            np.put_along_axis(open_, pick, False, 1)
            from_ = np.where(live, np.take_along_axis(found, pick, 1), -1)
            links = np.where(from_[:, :, None] >= 0, levels[level][from_ // LINKS**level], -1).reshape(len(queries), -1)
            links = np.sort(links, axis=1)
            links[:, 1:][links[:, 1:] == links[:, :-1]] = -1
            links = np.where(seen[rows, links], -1, links)
            seen[rows, links] = True
            near = np.where(links >= 0, np.einsum("qkd,qd->qk", unit[links], queries), -3)
            found, value = np.hstack([found, links]), np.hstack([value, near])
            open_ = np.hstack([open_, links >= 0])
            keep = np.argsort(-value, axis=1, kind="stable")[:, :width]
            found, value, open_ = (np.take_along_axis(x, keep, 1) for x in (found, value, open_))
    return found


def _index(shard: pd.DataFrame) -> pd.DataFrame:
    vectors = np.array(shard["vector"].tolist())
    levels = build_graph(vectors)
    return pd.DataFrame(
        {
            "shard": shard["shard"].iloc[:1],
            "nodes": [shard["node"].to_numpy()],
            "vectors": [_unit(vectors).tobytes()],
            "links": [[level.tobytes() for level in levels]],
        }
    )


def _search(k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                unit = np.frombuffer(row.vectors, np.float32).reshape(len(row.nodes), -1)
                levels = [
                    np.frombuffer(data, np.int32).reshape(-1, LINKS if n else 2 * LINKS) for n, data in enumerate(row.links)
                ]
                queries = _unit(np.array(row.query_vectors.tolist()))
                found = search_graph(unit, levels, queries)[:, :k]
                query, place = np.nonzero(found >= 0)
                node = found[query, place]
                near = np.einsum("nd,nd->n", queries[query], unit[node])
                yield pd.DataFrame(
                    {"query": np.asarray(row.query_nodes)[query], "node": np.asarray(row.nodes)[node], "near": near}
                )

    return run


def _norm(v: Column) -> Column:
    return F.sqrt(F.aggregate(v, F.lit(0.0), lambda total, x: total + x * x))


def _cosine(a: Column, b: Column) -> Column:
    dot = F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)
    return dot / (_norm(a) * _norm(b))


def usable(vectors: DataFrame, id: str, vector: str) -> DataFrame:
    """(id, vector) in double precision, without vectors that have no direction."""
    rows = vectors.select(vectors[f"`{id}`"].alias("id"), vectors[f"`{vector}`"].cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 5, id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The k vectors of the largest cosine to each query, by approximate search.

    ``queries`` has the same columns and may be part of ``vectors``; a query's
    own id is never among its results. Returns query_id, rank (from 1), id and
    score, the cosine of the original vectors in double precision; ties go to
    the smaller id. Vectors that are null, zero or hold a null or non-finite
    component take no part, and only vectors of one length are compared. Of
    equal vectors the index holds one, with the k + 1 smallest ids.
    """
    rows = usable(vectors, id, vector)
    copies = W.partitionBy("vector").orderBy("id")
    few = rows.distinct().withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
    nodes = few.groupBy("vector").agg(F.min("id").alias("node"), F.collect_list("id").alias("ids"))
    nodes = stored(nodes.withColumn("length", F.size("vector")), "vectors")
    shards = max(1, round(nodes.count() / SHARD))
    dealt = nodes.withColumn("shard", F.concat_ws("/", F.pmod(F.xxhash64("node"), F.lit(shards)), "length"))
    index = dealt.groupBy("shard").applyInPandas(
        _index, "shard string, nodes array<long>, vectors binary, links array<binary>"
    )
    index = stored(index, "graphs")

    wanted = stored(usable(queries, id, vector).distinct(), "queries")
    blocks = max(1, round(wanted.count() / QUERIES))
    block = wanted.groupBy(F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"), F.size("vector").alias("length"))
    block = block.agg(F.collect_list(F.struct("id", "vector")).alias("rows"))
    everywhere = block.withColumn("number", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    everywhere = everywhere.select(
        F.concat_ws("/", "number", "length").alias("shard"),
        F.col("rows.id").alias("query_nodes"),
        F.col("rows.vector").alias("query_vectors"),
    )
    # Spark takes the repeated queries for as small as the stored ones; a broadcast would gather them all on the driver.
    found = index.join(everywhere.hint("merge"), "shard").mapInPandas(_search(k + 1), "query long, node long, near float")
    nearest_nodes = W.partitionBy("query").orderBy(F.desc("near"), "node")
    found = found.withColumn("place", F.row_number().over(nearest_nodes)).where(F.col("place") <= 2 * (k + 1))

    pairs = found.join(nodes.select("node", "ids", F.col("vector").alias("theirs")), "node")
    pairs = pairs.join(wanted.select(F.col("id").alias("query"), F.col("vector").alias("own")), "query")
    scored = pairs.select("query", _cosine(F.col("own"), F.col("theirs")).alias("score"), F.explode("ids").alias("id"))
    best = W.partitionBy("query").orderBy(F.desc("score"), "id")
    ranked = scored.where("id <> query").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select(F.col("query").alias("query_id"), "rank", F.col("id").alias(id), "score")
