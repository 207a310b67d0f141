"""Near-duplicate embeddings by counting collisions on many one-dimensional projections.

Sorting the vectors along a random direction brings near ones together, but also many others. So
the projections are used twice. Vectors that lie farthest out on the same two of a set of directions
meet in one group; the lower the cosine, the more such sets are used, so that all but ``MISSED`` of the
pairs at that cosine meet. In a group, every vector opens a window around its own place on each of ``PROJECTIONS`` directions and counts
in how many of them another vector falls. Pairs whose count reaches what linked ones almost always
reach are verified by their cosine in double precision.

Where many vectors meet, they are dealt into blocks, and every two blocks are compared in a task of
their own, so that no task grows with the number of vectors that are near each other.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legworks.llm.graph import clusters, components, stored

DIRECTIONS, PROJECTIONS = 64, 64
#: Share of pairs at the cosine asked for that may fail to meet, and as many again that may collide too rarely.
MISSED = 1e-3
#: Vectors per group of keys and per block of one key, on average, and pairs compared at a time.
GROUP_ROWS, BLOCK_ROWS, PAIRS_AT_ONCE = 10_000, 5_000, 20_000


@lru_cache(maxsize=8)
def directions(width: int, tables: int) -> tuple[np.ndarray, np.ndarray]:
    """Random directions for vectors of a width: those of the tables, two sets each, and the others."""
    random = np.random.default_rng(width)
    return random.normal(size=(width, 2 * tables, DIRECTIONS)), random.normal(size=(width, PROJECTIONS))


def tables_for(cosine: float, miss: float = MISSED) -> int:
    """Tables after which a pair at ``cosine`` has met but for ``miss`` of cases.

    Along random directions, the places of two vectors are normal numbers correlated by their cosine,
    whatever the vectors' length. Drawing such places shows how often both lie farthest out on the same one.
    """
    if not 0 < cosine <= 1:
        raise ValueError("vectors can only be linked by a cosine over 0 and up to 1")
    random, same, draws = np.random.default_rng(1), 0, 20
    for _ in range(draws):
        x, other = random.normal(size=(2, 10_000, DIRECTIONS))
        y = cosine * x + math.sqrt(1 - cosine * cosine) * other
        far, rows = np.abs(x).argmax(1), np.arange(len(x))
        same += np.mean((far == np.abs(y).argmax(1)) & (x[rows, far] * y[rows, far] > 0))
    meets = (same / draws) ** 2
    return 1 if meets >= 1 - miss else math.ceil(math.log(miss) / math.log1p(-meets))


def table_keys(unit: np.ndarray, tables: int) -> np.ndarray:
    """Per vector and table, the two directions that it lies farthest out on, and to which side."""
    sets, _ = directions(unit.shape[1], tables)
    keys = np.empty((len(unit), 2 * tables), np.int32)
    for k in range(2 * tables):
        along = unit @ sets[:, k]
        far = np.abs(along).argmax(1)
        keys[:, k] = 2 * far + (along[np.arange(len(unit)), far] > 0)
    return keys[:, ::2] * (2 * DIRECTIONS) + keys[:, 1::2]


def calibrated(cosine: float, miss: float = MISSED) -> tuple[float, int]:
    """Half a window's width, and the collisions that a pair at ``cosine`` reaches but for ``miss`` of cases."""
    inside, total, below = 0.9, 0.0, 0
    while (total := total + math.comb(PROJECTIONS, below) * inside**below * (1 - inside) ** (PROJECTIONS - below)) < miss:
        below += 1
    return 1.645 * math.sqrt(2 - 2 * cosine), below


def link_vectors(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """One row per row of ``vectors``: vec_id, n_links, component_id and kept.

    Two vectors link if their cosine is at least ``cosine``. n_links counts the other rows a vector
    links with, component_id is the smallest vec_id reachable over links, and kept marks the rows
    that carry it. A vector that is null, zero or holds null or non-finite components links with
    nothing, nor do vectors of different lengths. Links are between rows, whatever their ids: rows that
    share a vec_id count separately, and rows without one link too. component_id is null where no
    reachable row has an id; such rows are not kept. An empty table gives no rows. Columns other than vec_id
    and embedding are not read.
    """
    usable = F.expr(
        "embedding is not null and forall(embedding, x -> coalesce(abs(x) < double('infinity'), false))"
        " and exists(embedding, x -> x <> 0)"
    )
    vectors = vectors.select("vec_id", F.when(usable, F.col("embedding").cast("array<double>")).alias("embedding"))
    # Ids may be missing or repeated, so different vectors are told apart by a number that is written with them.
    different = vectors.where("embedding is not null").groupBy("embedding").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    nodes = stored(different.withColumn("node", F.monotonically_increasing_id()), "vectors")
    (half, enough), tables = calibrated(cosine), tables_for(cosine)

    def keyed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["embedding"]
            widths = np.diff(lists.offsets.to_numpy())
            for width in np.unique(widths):
                own = batch.filter(pa.array(widths == width))
                unit = own["embedding"].flatten().to_numpy().reshape(-1, width)
                unit = unit / np.abs(unit).max(1, keepdims=True)
                unit = unit / np.linalg.norm(unit, axis=1, keepdims=True)
                keys = table_keys(unit, tables) * tables + np.arange(tables, dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [own["node"], own["copies"], pa.array([r.tobytes() for r in unit], pa.binary()),
                     pa.array(list(keys), pa.list_(pa.int32())), pa.array([width] * len(keys), pa.int32())],
                    ["node", "copies", "unit", "keys", "width"],
                )

    def counted(table: pa.Table) -> pa.Table:
        key, low, high, own = (table[c].to_numpy() for c in ("key", "low", "high", "own"))
        order = np.lexsort((own, high, low, key))
        key, low, high, own = (x[order] for x in (key, low, high, own))
        table = table.select(["node", "copies", "unit", "keys"]).take(pa.array(order)).combine_chunks()
        node, copies = (table[c].to_numpy() for c in ("node", "copies"))
        unit = np.frombuffer(b"".join(table["unit"].to_pylist())).reshape(len(key), -1)
        keys = table["keys"].combine_chunks().flatten().to_numpy().reshape(len(key), -1)
        places = unit @ directions(unit.shape[1], tables)[1]
        earlier = np.arange(tables) < (key % tables)[:, None]
        # A row is compared with those from begin to end: the later ones of its block, or all of the other block.
        bounds = np.flatnonzero(np.r_[True, (np.diff(key) != 0) | (np.diff(low) != 0) | (np.diff(high) != 0), True])
        cell = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        end = bounds[1:][cell]
        second = np.bincount(cell, own == high).astype(np.int64)[cell]
        begin = np.where(low == high, np.arange(len(key)) + 1, np.where(own == low, end - second, end))
        count, linked = np.zeros(len(key), np.int64), np.zeros(len(key), bool)
        first, apart = np.arange(len(key)), 0
        while len(first := first[begin[first] + apart < end[first]]):
            for a in np.array_split(first, len(first) // PAIRS_AT_ONCE + 1):
                b = begin[a] + apart
                new = ~((keys[a] == keys[b]) & earlier[a]).any(1)  # else an earlier table counts the pair
                a, b = a[new], b[new]
                near = (np.abs(places[a] - places[b]) <= half).sum(1) >= enough
                a, b = a[near], b[near]
                near = np.einsum("ij,ij->i", unit[a], unit[b]) >= cosine
                a, b = a[near], b[near]
                linked[a] = linked[b] = True
                count[a] += copies[b]
                np.add.at(count, b, copies[a])
            apart += 1
        root, some = np.arange(len(key)), np.flatnonzero(linked)
        for members in np.split(some, np.flatnonzero(np.diff(cell[some])) + 1):
            near_ones = unit[members]
            root[members] = members[clusters(len(members), lambda i, others, x=near_ones: x[others] @ x[i] >= cosine)]
        return pa.table({"node": node[some], "links": count[some], "root": node[root][some]})

    vectors_keyed = nodes.mapInArrow(keyed, "node bigint, copies bigint, unit binary, keys array<int>, width int")
    # Only keys of more than a block are listed, so there are few next to the vectors.
    large = stored(
        vectors_keyed.select("width", F.explode("keys").alias("key")).groupBy("width", "key").agg(F.count("*").alias("n"))
        .where(F.col("n") > BLOCK_ROWS).withColumn("blocks", F.ceil(F.col("n") / BLOCK_ROWS)), "large_keys",
    )
    copied = large.agg(F.sum(F.col("n") * (F.col("blocks") - 1))).first()[0] or 0
    groups = max(1, (nodes.count() * tables + copied) // GROUP_ROWS)
    blocks = F.coalesce("blocks", F.lit(1))
    cells = (
        vectors_keyed.select("*", F.explode("keys").alias("key")).join(F.broadcast(large.drop("n")), ["width", "key"], "left")
        .withColumn("own", F.pmod(F.xxhash64("unit"), blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
        .select("width", "key", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "node", "copies", "unit", "keys")
        .withColumn("grp", F.pmod(F.xxhash64("key", "low", "high"), F.lit(groups)))
    )
    found = stored(cells.groupBy("grp", "width").applyInArrow(counted, "node bigint, links bigint, root bigint"), "links")
    linked = found.groupBy("node").agg(F.sum("links").alias("links"))
    edges = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    grouped = nodes.join(linked, "node", "left").join(edges, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    per_node = grouped.join(smallest, "component").select(
        "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id", F.lit(True).alias("usable")
    )
    return (
        vectors.join(per_node, "embedding", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.when(F.col("usable"), F.col("component_id")).otherwise(F.col("vec_id")).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
    )
