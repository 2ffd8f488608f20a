"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Two fingerprints within the allowed distance agree in at least one of
``distance + 1`` blocks of bits. So fingerprints are dealt into shards by block
value, and every shard is searched with a BK-tree: children hang on edges
labelled with their distance to the parent, and a search follows only edges
whose label is within the radius of the distance at hand. A crowded shard is
split by the blocks of its remaining bits, and what is still crowded into cells
of bounded size that together hold every pair. Tasks return links from each
fingerprint to its local root, never all pairs, and connected components join
them across shards.

Exact copies share a fingerprint, so only distinct fingerprints are searched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanpulse.llm.components import connected_components
from urbanpulse.llm.scratch import written
from urbanpulse.sources.tables import read_table

BITS = 64
#: Fingerprints in a shard from which on it is split.
MAX_SHARD = 4096
#: Rows that a task searches at once, rounded up to whole shards.
SEARCH_ROWS = 32_768
#: Searches that run side by side, which bounds the memory for crowded trees.
SEARCH_STEP = 1024


def simhash(text: str | Column, shingle: int = 3) -> Column:
    """The 64-bit SimHash of a text as a signed long.

    A-Z are lower-cased, words stand between ASCII white space, and every
    shingle of words counts as often as it occurs. A text with fewer words is one
    shingle; a text without words, or null, has the fingerprint zero.
    """
    @F.pandas_udf("long")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return fingerprints(text)


def fingerprint(text: str | None, shingle: int) -> int:
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    stops = ends[min(shingle, len(words)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, stops)], "<u8")
    counts = np.zeros(BITS, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65_536 + 1):
        bits = np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, BITS)
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def linked_fingerprints(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints within ``distance`` bits.

    ``fingerprints`` has one column of distinct longs.
    """
    n = distance + 1
    single = fingerprints.toDF("f").withColumn("shard", F.lit(0).cast("long"))
    small, crowded = _split_crowded(_by_block(single, [
        [b for b in range(BITS) if b % n == k] for k in range(n)]))
    small_finer, crowded = _split_crowded(_by_block(crowded, [
        [b for b in range(BITS) if b // n % n == k] for k in range(n)]))
    n_parts = F.ceil(F.col("n") / MAX_SHARD).cast("int")
    cells = crowded.select("f", "shard", F.pmod(F.xxhash64("f"), n_parts).cast("int").alias("part"),
                           F.explode(F.sequence(F.lit(0), n_parts - 1)).alias("other"))
    cells = cells.select("f", F.xxhash64("shard", F.least("part", "other"),
                                         F.greatest("part", "other")).alias("shard"))
    dealt = small.unionByName(small_finer).unionByName(cells)
    return (dealt.repartition("shard").sortWithinPartitions("shard")
            .mapInPandas(lambda batches: _search(batches, distance), "a long, b long"))


def _by_block(rows: DataFrame, blocks: list[list[int]]) -> DataFrame:
    """Deal each fingerprint into one shard per block of bits, by the block's value."""
    masks = [np.uint64(sum(1 << b for b in block)).astype(np.int64).item() for block in blocks]
    block = F.explode(F.array(*[F.struct(F.lit(k).alias("k"), F.lit(m).alias("mask"))
                                for k, m in enumerate(masks)]))
    return rows.select("f", "shard", block.alias("block")).select(
        "f", F.xxhash64("shard", "block.k", F.col("f").bitwiseAND(F.col("block.mask"))).alias("shard"))


def _split_crowded(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of shards within the limit, and the others with their shard's size ``n``."""
    rows = written(rows, "simhash-shards")
    crowded = written(rows.groupBy("shard").agg(F.count(F.lit(1)).alias("n"))
                      .filter(F.col("n") > MAX_SHARD), "simhash-crowded")
    return rows.join(crowded, "shard", "left_anti"), rows.join(crowded, "shard")


def _search(batches: Iterator[pd.DataFrame], distance: int) -> Iterator[pd.DataFrame]:
    """Gather whole shards from rows in shard order and link each portion."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= SEARCH_ROWS:
            rows = pd.concat(held)
            open_shard = rows["shard"].to_numpy() == rows["shard"].iloc[-1]  # it may go on
            held = [rows[open_shard]]
            yield _links(rows[~open_shard], distance)
    if held:
        yield _links(pd.concat(held), distance)


def _links(rows: pd.DataFrame, distance: int) -> pd.DataFrame:
    """Each linked fingerprint with the root of its links within these shards."""
    values = rows["f"].to_numpy().view(np.uint64)
    _, roots, shards = np.unique(rows["shard"].to_numpy(), return_index=True, return_inverse=True)
    tree = bk_trees(values, roots[shards])
    parent = np.arange(len(values))
    for start in range(0, len(values), SEARCH_STEP):
        queries = np.arange(start, min(start + SEARCH_STEP, len(values)))
        for found in within(tree, values, queries, roots[shards[queries]], distance):
            _unite(parent, *found)
    member = np.flatnonzero(parent != np.arange(len(values)))
    signed = values.view(np.int64)
    return pd.DataFrame({"a": signed[member], "b": signed[parent[member]]})


def bk_trees(values: np.ndarray, roots: np.ndarray) -> np.ndarray:
    """A BK-tree per root over the values that belong to it.

    ``children[node, d]`` is the child at distance ``d``, or -1. All values descend
    one edge at a time; the first to reach a free edge becomes the child there.
    """
    children = np.full((len(values), BITS + 1), -1, np.int32)
    edges = children.reshape(-1)
    moving = np.flatnonzero(roots != np.arange(len(values)))
    node = roots[moving]
    while len(moving):
        edge = node * (BITS + 1) + np.bitwise_count(values[moving] ^ values[node])
        free = np.flatnonzero(edges[edge] < 0)
        edges[edge[free[::-1]]] = moving[free[::-1]]  # the first one is written last
        node = edges[edge]
        below = node != moving
        moving, node = moving[below], node[below]
    return children


def within(children: np.ndarray, values: np.ndarray, queries: np.ndarray, nodes: np.ndarray,
           distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of a query and a value within ``distance``, level by level of the trees."""
    while len(queries):
        apart = np.bitwise_count(values[queries] ^ values[nodes]).astype(np.int64)
        near = (apart <= distance) & (queries != nodes)
        yield queries[near], nodes[near]
        label = apart[:, None] + np.arange(-distance, distance + 1)
        allowed = (label >= 0) & (label <= BITS)
        below = np.where(allowed, children[nodes[:, None], np.clip(label, 0, BITS)], -1)
        row, column = np.nonzero(below >= 0)
        queries, nodes = queries[row], below[row, column]


def _unite(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the sets of each pair; ``parent`` always points straight at the roots."""
    while True:
        low, high = np.minimum(parent[a], parent[b]), np.maximum(parent[a], parent[b])
        apart = low != high
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(parent, high[apart], low[apart])
        while (parent != (above := parent[parent])).any():
            parent[:] = above


def similar_documents(documents: DataFrame, shingle: int = 3, distance: int = 3,
                      key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``fingerprint`` (a long) and ``component_id`` for every document.

    ``component_id`` is the smallest key that links of at most ``distance`` differing
    bits reach, the own one included. Rows without a key stay and name no component.
    """
    marked = written(documents.select(F.col(key).alias("key"), simhash(text, shingle).alias("f")),
                     "simhash")
    firsts = written(marked.groupBy("f").agg(F.min("key").alias("first")), "simhash-firsts")
    linked = connected_components(linked_fingerprints(firsts.select("f"), distance))
    roots = firsts.join(linked.withColumnRenamed("node", "f"), "f", "left").select(
        "f", "first", F.coalesce("component", "f").alias("root"))
    smallest = roots.groupBy("root").agg(F.min("first").alias("component_id"))
    named = roots.join(smallest, "root").select("f", "component_id")
    return marked.join(named, "f").select(
        F.col("key").alias(key), F.col("f").alias("fingerprint"), "component_id")


def without_near_duplicates(documents: DataFrame, shingle: int = 3, distance: int = 3,
                            key: str = "doc_id", text: str = "text") -> DataFrame:
    """The document with the smallest key of each group, with its own columns.

    Documents without a key stay. Rows that share a key stay or go together.
    """
    groups = similar_documents(documents, shingle, distance, key, text)
    repeats = written(groups.filter(F.col(key) != F.col("component_id")).select(F.col(key).alias("_key"))
                      .distinct(), "near-duplicates")
    return documents.join(repeats, F.col(key) == F.col("_key"), "left_anti")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and group of near-duplicates for every document of the corpus."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    return similar_documents(documents).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
