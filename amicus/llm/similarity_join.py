"""Near-duplicate documents: an exact Jaccard join on the word n-grams (shingles) of whole texts.

Documents with equal shingle sets become one node. Shingles are hashed into ``GROUPS`` groups, and a
node's counts per group are a point in an R-tree: the sum of coordinate-wise minima bounds
the overlap of two nodes, and of a node with a whole branch, from above.

Nodes that are similar must share one of their first shingles in an order that all agree on, with
widely shared shingles last. Each set of nodes that meet at such a shingle is searched by its tree
for pairs that the bound allows; these pairs connect nodes into groups. In each group the tree
is searched again, and surviving pairs are verified on their shingles. Only the connections between
documents are asked for, so pairs that are already connected are passed over.

Groups beyond ``CELL_NODES`` nodes are worked on in blocks that share a few pivots; then what is not yet
connected to a group's largest part is compared with everything else in it, again in blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from amicus.llm.storage import staged
from amicus.llm.words import lower_words, mix, text_slices
from amicus.operators.components import component_labels

GROUPS = 256
LEAF_NODES = 32
CELL_NODES = 2000
PIVOTS = 8
# A shingle counts as widely shared when it is in this part of all documents.
COMMON_SHARE = 0.0005
# Rows of 64 bits in the filter of the texts to read again: 16 MB at most, whatever the input.
FILTER_ROWS = 1 << 20
_CHUNK_SHINGLES = 1 << 22
_NODE = "node long, n_shingles long"


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles, hashed and in ascending order, and the offset of each text.

    A text with fewer words has its whole sequence as its only shingle; one without words has none.
    """
    cut = lower_words(texts)
    h, counts = cut.hashes, cut.counts()
    text_of = np.repeat(np.arange(len(texts), dtype=np.int32), counts)
    shingles, owner = [], []
    for width in range(1, words + 1):
        n = len(h) - width + 1
        if n <= 0:
            continue
        fits = text_of[:n] == text_of[width - 1:]
        if width < words:
            fits &= counts[text_of[:n]] == width
        at = np.flatnonzero(fits)
        value = np.full(len(at), width, dtype=np.uint64)
        for k in range(width):
            value = mix(value) + h[at + k]
        shingles.append(mix(value))
        owner.append(text_of[at])
    if not shingles:
        return np.zeros(0, dtype=np.uint64), np.zeros(len(texts) + 1, dtype=np.int64)
    value, text = np.concatenate(shingles), np.concatenate(owner)
    order = np.argsort(value)
    order = order[np.argsort(text[order], kind="stable")]
    value, text = value[order], text[order]
    new = np.ones(len(value), dtype=bool)
    new[1:] = (value[1:] != value[:-1]) | (text[1:] != text[:-1])
    value, text = value[new], text[new]
    return value, np.searchsorted(text, np.arange(len(texts) + 1))


def _node_ids(value: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One hash per set of shingles; 0 for none."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(value ^ np.uint64(0x5851F42D4C957F2D)))])
    found = mix(sums[offsets[1:]] - sums[offsets[:-1]])
    return np.where(np.diff(offsets) > 0, np.where(found == 0, 1, found), 0).astype(np.uint64)


def group_counts(value: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many of each set's shingles fall into each group."""
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    cell = owner * GROUPS + (value >> np.uint64(56)).astype(np.int64)
    return np.bincount(cell, minlength=(len(offsets) - 1) * GROUPS).reshape(-1, GROUPS).astype("<u4")


def _sketch(docs: DataFrame, words: int) -> DataFrame:
    """Each row's node and set size, and beside them the shingles that a chunk of texts shares widely."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[np.ndarray] = []
        texts = 0

        def common() -> pa.RecordBatch:
            value, n = np.unique(np.concatenate([*pending, np.zeros(0, np.uint64)]), return_counts=True)
            often = n >= max(4, COMMON_SHARE * texts)
            return pa.RecordBatch.from_pydict({
                "doc_id": pa.nulls(often.sum(), pa.int64()), "node": value[often].view(np.int64), "n_shingles": n[often],
                "common": np.ones(often.sum(), dtype=bool), "counts": pa.nulls(often.sum(), pa.binary())})

        for batch in batches:
            at = 0
            for rows in text_slices(batch.column(1), 2 << 20):
                value, offsets = shingle_sets(rows, words)
                pending.append(value)
                texts += len(rows)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column(0).slice(at, len(rows)), "node": _node_ids(value, offsets).view(np.int64),
                    "n_shingles": np.diff(offsets), "common": np.zeros(len(rows), dtype=bool),
                    "counts": pa.array([x.astype("u1" if x.max() < 256 else "<u4").tobytes()
                                        for x in group_counts(value, offsets)], pa.binary())})
                at += len(rows)
                if sum(map(len, pending)) > _CHUNK_SHINGLES:
                    yield common()
                    pending, texts = [], 0
        yield common()

    return docs.mapInArrow(sketch, f"doc_id long, {_NODE}, common boolean, counts binary")


def _meetings(docs: DataFrame, words: int, percent: int, common: np.ndarray) -> DataFrame:
    """``meeting`` and ``node``: the sets of nodes that share one of the shingles similar nodes must share.

    Sets of n shingles with at least ``percent`` of their union in common share one of their first
    n - ceil(n * percent / 100) + 1 in any common order. Shingles whose nodes have the same lowest
    one make one meeting, so that near copies, or texts with a passage in common, meet a few times
    and not at every shingle.
    """

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch.column(0), 2 << 20):
                value, offsets = shingle_sets(rows, words)
                nodes, sizes = _node_ids(value, offsets).view(np.int64), np.diff(offsets)
                owner = np.repeat(np.arange(len(rows), dtype=np.int32), sizes)
                if len(common):
                    at = np.minimum(np.searchsorted(common, value), len(common) - 1)
                    value = value[np.argsort(2 * owner + (common[at] == value), kind="stable")]
                rank = np.arange(len(value)) - offsets[owner]
                needed = sizes - -(-sizes * percent // 100) + 1
                # Copies within the slice tell of their shingles once.
                copy = np.ones(len(rows), dtype=bool)
                copy[np.unique(nodes, return_index=True)[1]] = False
                kept = (rank < needed[owner]) & ~copy[owner]
                yield pa.RecordBatch.from_pydict({
                    "meeting": value[kept].view(np.int64), "size": sizes[owner[kept]], "node": nodes[owner[kept]]})

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = [np.zeros((3, 0), dtype=np.int64)]  # rows of a shingle that may go on in the next batch

        def told(rows: np.ndarray) -> pa.RecordBatch:
            new = np.ones(rows.shape[1], dtype=bool)
            new[1:] = (rows[:, 1:] != rows[:, :-1]).any(0)
            shingle, size, node = rows[:, new]
            # In order of size, a node can only be similar to another if it can be to one next to it.
            near = np.zeros(len(node) + 1, dtype=bool)
            near[1:-1] = (shingle[1:] == shingle[:-1]) & (100 * size[:-1] >= percent * size[1:])
            possible = near[1:] | near[:-1]
            shingle, node = shingle[possible], node[possible]
            starts = np.flatnonzero(np.concatenate([[True], shingle[1:] != shingle[:-1]])) if len(node) else node
            # The lowest node names the meeting, so meetings of much the same nodes mostly become one.
            spread = mix(node.view(np.uint64))
            lowest = np.minimum.reduceat(spread, starts) if len(node) else spread
            who = np.repeat(lowest, np.diff(np.append(starts, len(node))))
            order = np.lexsort((node, who))
            who, node = who[order].view(np.int64), node[order]
            new = np.ones(len(node), dtype=bool)
            new[1:] = (who[1:] != who[:-1]) | (node[1:] != node[:-1])
            return pa.RecordBatch.from_pydict({"meeting": who[new], "node": node[new]})

        for batch in batches:
            rows = np.stack([c.to_numpy() for c in batch.columns])
            if not rows.shape[1]:
                continue
            if waiting[0].shape[1] and rows[0, -1] == waiting[0][0, 0]:
                waiting.append(rows)
                continue
            last = int(np.searchsorted(rows[0], rows[0, -1]))
            yield told(np.concatenate([*waiting, rows[:, :last]], axis=1))
            waiting = [rows[:, last:]]
        yield told(np.concatenate(waiting, axis=1))

    return docs.select("text").mapInArrow(prefixes, "meeting long, size long, node long").repartition("meeting") \
        .sortWithinPartitions("meeting", "size", "node").mapInArrow(meet, "meeting long, node long").distinct()


def connecting_links(sizes: np.ndarray, points: np.ndarray, percent: int,
                     overlap: Callable[[int, int], int] | None = None) -> list[tuple[int, int]]:
    """Links that connect all similar sets with each other, found through an R-tree of group counts.

    Two sets are similar when 100 * overlap >= ``percent`` * union; without ``overlap`` those that
    the bound allows count as similar. Of the links within a connected part only as many are
    returned as connect it.
    """
    m = len(sizes)
    order = np.lexsort((*points.T[:4], sizes))
    sizes, points = sizes[order], points[order]
    leaves = np.arange(0, m, LEAF_NODES)
    corners = np.maximum.reduceat(points, leaves, axis=0)
    leaf_low = sizes[leaves]
    part, links = np.arange(m), []
    for i in range(m):
        n = sizes[i]
        # Only later sets, up to the largest that can be similar, in leaves whose corner allows the overlap.
        branch = np.flatnonzero((leaves + LEAF_NODES > i + 1) & (leaf_low * percent <= n * 100))
        bound = np.minimum(corners[branch], points[i]).sum(1)
        branch = branch[(100 + percent) * bound >= percent * (n + np.maximum(leaf_low[branch], n))]
        near = (leaves[branch][:, None] + np.arange(LEAF_NODES)).ravel()
        near = near[(near > i) & (near < m)]
        near = near[part[near] != part[i]]
        bound = np.minimum(points[near], points[i]).sum(1)
        fits = (100 + percent) * bound >= percent * (n + sizes[near])
        near, bound = near[fits], bound[fits]
        for j in near[np.argsort(-bound, kind="stable")].tolist():
            if part[j] == part[i]:
                continue
            if overlap:
                shared = overlap(int(order[i]), int(order[j]))
                if 100 * shared < percent * (n + sizes[j] - shared):
                    continue
            links.append((int(order[i]), int(order[j])))
            part[part == part[j]] = part[i]
    return links


def _links(cells: DataFrame, percent: int, data: str) -> DataFrame:
    """Links within each cell; ``data`` names the column with a node's ``shingles`` or only its ``counts``."""
    verify = data == "shingles"

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def told(nodes: list[int], found: list[bytes]) -> pa.RecordBatch:
            if verify:
                sets = [np.frombuffer(x, dtype=np.uint64) for x in found]
                sizes = np.array([len(x) for x in sets])
                points = group_counts(np.concatenate(sets), np.concatenate([[0], np.cumsum(sizes)]))
            else:
                points = np.array([np.frombuffer(x, dtype=f"<u{len(x) // GROUPS}") for x in found], dtype=np.int64)
                sizes = points.sum(1).astype(np.int64)

            def overlap(i: int, j: int) -> int:
                at = np.minimum(np.searchsorted(sets[j], sets[i]), len(sets[j]) - 1)
                return int((sets[j][at] == sets[i]).sum())

            links = connecting_links(sizes, points.astype(np.int64), percent, overlap if verify else None)
            return pa.RecordBatch.from_pydict({
                "a": pa.array([nodes[i] for i, _ in links], pa.int64()),
                "b": pa.array([nodes[j] for _, j in links], pa.int64())})

        current, nodes, found = None, [], []
        for batch in batches:
            for cell, node, content in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if cell != current:
                    if len(nodes) > 1:
                        yield told(nodes, found)
                    current, nodes, found = cell, [], []
                if not nodes or nodes[-1] != node:
                    nodes.append(node)
                    found.append(content)
        if len(nodes) > 1:
            yield told(nodes, found)

    return cells.select("cell", "node", data).repartition("cell").sortWithinPartitions("cell", "node") \
        .mapInArrow(link, "a long, b long")


def _node_shingles(docs: DataFrame, words: int) -> DataFrame:
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for rows in text_slices(batch.column(2), 2 << 20):
                value, offsets = shingle_sets(rows, words)
                yield pa.RecordBatch.from_pydict({
                    "group": batch.column(0).slice(at, len(rows)), "node": _node_ids(value, offsets).view(np.int64),
                    "wanted": batch.column(1).slice(at, len(rows)),
                    "shingles": pa.array([value[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)],
                                         pa.binary())})
                at += len(rows)

    return docs.mapInArrow(sets, "group long, node long, wanted long, shingles binary").where("node = wanted") \
        .drop("wanted")


def _group_links(nodes: DataFrame, percent: int, cell_nodes: int) -> DataFrame:
    """All links that connect the nodes of each ``group``."""
    sizes = staged(nodes.groupBy("group").agg(F.count("*").alias("size")).where(F.col("size") > cell_nodes), "large-groups")
    large = not sizes.isEmpty()
    if not large:
        return staged(_links(nodes.withColumn("cell", F.col("group")), percent, "shingles"), "links")
    blocks = F.ceil(F.coalesce("size", F.lit(1)) / cell_nodes).cast("long")
    sized = nodes.join(sizes, "group", "left").withColumn("blocks", blocks)
    by_node = Window.partitionBy("group").orderBy("node")
    pivots = sized.where("blocks > 1").select("group", "node", "blocks") \
        .withColumn("rank", F.row_number().over(by_node)).where(F.col("rank") <= PIVOTS) \
        .select("group", "node", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    placed = sized.withColumn("cell", F.xxhash64("group", own)).select("cell", "node", "shingles").unionByName(
        nodes.join(pivots, ["group", "node"]).select(F.xxhash64("group", "block").alias("cell"), "node", "shingles"))
    links = staged(_links(placed, percent, "shingles"), "links")

    # What is left of a large group: all but its largest connected part, against everything.
    parts = component_labels(links)
    inside = staged(sized.where("blocks > 1").join(parts, "node", "left").select(
        "group", "node", F.coalesce("component", "node").alias("part")), "parts")
    counted = inside.groupBy("group", "part").agg(F.count("*").alias("n"))
    main = counted.groupBy("group").agg(F.max(F.struct("n", "part"))["part"].alias("main"), F.sum("n").alias("size"))
    left = staged(inside.join(main, "group").where(F.col("part") != F.col("main")).select("group", "node"), "left")
    if left.isEmpty():
        return links
    shapes = staged(left.groupBy("group").agg(F.ceil(F.count("*") / cell_nodes).cast("long").alias("left_blocks")).join(
        main.select("group", F.ceil(F.col("size") / cell_nodes).cast("long").alias("all_blocks")), "group"), "shapes")
    shaped = nodes.join(shapes, "group")

    def spread(rows: DataFrame, own: str, other: str) -> DataFrame:
        block = F.pmod(F.xxhash64("node"), F.col(own)).alias(own)
        return rows.select("group", "node", "shingles", block, F.explode(
            F.sequence(F.lit(0).cast("long"), F.col(other) - 1)).alias(other))

    crossed = spread(shaped.join(left, ["group", "node"], "left_semi"), "left_blocks", "all_blocks") \
        .unionByName(spread(shaped, "all_blocks", "left_blocks")) \
        .withColumn("cell", F.xxhash64("group", "left_blocks", "all_blocks"))
    return links.unionByName(staged(_links(crossed, percent, "shingles"), "links"))


def _likely_in(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """``rows`` whose ``doc_id`` is in the one column of ``ids``, and a few others.

    The ids set bits of a table of bounded size, which is broadcast, so that the texts of other
    documents need not be shuffled. With very many ids the filter lets more rows pass.
    """
    def place(name: str) -> Column:
        return F.pmod(F.xxhash64(name), F.lit(64 * FILTER_ROWS))

    def bit(name: str) -> Column:
        return F.expr(f"shiftleft(1L, cast({name} % 64 as int))")

    bits = ids.select(place(ids.columns[0]).alias("place")) \
        .groupBy(F.shiftright("place", 6).alias("filter_row")).agg(F.bit_or(bit("place")).alias("filter_bits"))
    placed = rows.withColumn("place", place("doc_id")).withColumn("filter_row", F.shiftright("place", 6))
    return placed.join(F.broadcast(bits), "filter_row") \
        .where(F.col("filter_bits").bitwiseAND(bit("place")) != 0).select(*rows.columns)


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80, cell_nodes: int = CELL_NODES,
                      doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row.

    Two documents are linked when 100 * overlap >= ``percent`` * union of their distinct shingles of
    ``words`` words (A-Z and a-z alike, split at ASCII white space; a shorter text is one shingle).
    ``component_id`` is the smallest id that links lead to, the document's own included. A text
    that is null or has no words is linked with nothing. Rows without an id take part, but
    cannot name a component; where no member has an id, neither has the component.
    Other columns are ignored.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    sketched = staged(_sketch(rows, words), "sketch")
    members = sketched.where(~F.col("common")).select("doc_id", "node", "n_shingles")
    often = COMMON_SHARE * members.count()
    # At most the average set size divided by COMMON_SHARE shingles are that common.
    common = sketched.where("common").groupBy("node").agg(F.sum("n_shingles").alias("n")).where(F.col("n") >= max(4, often))
    shared = np.sort(np.array([r[0] for r in common.select("node").collect()], dtype=np.int64).view(np.uint64))
    meetings = staged(_meetings(rows, words, percent, shared), "meetings")
    points = sketched.where(~F.col("common")).select("node", "counts") \
        .join(meetings.select("node").distinct(), "node", "left_semi").dropDuplicates(["node"])
    near = staged(_links(meetings.join(points, "node").withColumnRenamed("meeting", "cell"), percent, "counts"), "near")
    groups = component_labels(near).select("node", F.col("component").alias("group"))
    lowest = members.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("lowest_id"))
    wanted = staged(groups.join(lowest, "node"), "wanted")
    texts = _likely_in(rows, wanted.select("lowest_id")).join(wanted, F.col("doc_id").eqNullSafe(F.col("lowest_id"))).select("group", "node", "text")
    nodes = staged(_node_shingles(texts, words), "shingles")
    parts = component_labels(_group_links(nodes, percent, cell_nodes))
    named = parts.join(lowest, "node").groupBy("component").agg(F.min("lowest_id").alias("component_id"))
    resolved = staged(lowest.join(parts.join(named, "component"), "node", "left").select(
        F.col("node").alias("known"), F.coalesce("component_id", "lowest_id").alias("component_id")), "components")
    return members.join(resolved, (F.col("node") == F.col("known")) & (F.col("n_shingles") > 0), "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
        .alias("component_id"))


def drop_similar_documents(docs: DataFrame, words: int = 5, percent: int = 80, doc_id: str = "doc_id",
                           text: str = "text") -> DataFrame:
    """The rows of a table with unique ids without those linked to a smaller id; rows without an id stay."""
    found = similar_documents(docs, words, percent, doc_id=doc_id, text=text)
    dropped = found.where(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias(doc_id))
    return docs.join(dropped, doc_id, "left_anti")
