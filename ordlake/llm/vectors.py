"""Near-duplicate embeddings by NN-descent.

Every vector keeps a short list of its nearest known neighbours. The lists start from
vectors that lie next to each other in several random projection orders and are then
refined: vectors that share a neighbour are compared, as neighbours of neighbours are
likely neighbours. Pairs above the threshold link vectors to groups. A list full of links
would lead nowhere but into its own group, so it gets more room, twice as much in every
round. A group may still hold more links than the lists have room for, so every group is
at last compared within itself and the links of its members become complete.

Two measures tell the share of links found, and the search goes on with new projections
until both reach the recall asked for. A sample of vectors is compared with all others.
Where links are rare that shows little, so copies of a sample of vectors, turned until they
are only just linked to it, are searched for along with the table's own vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ordlake.llm.components import connected_components
from ordlake.llm.tables import settle

LIST = 8  # neighbours kept for each vector, more where all of them are links
ORDERS = 6  # random projection orders for each round of seeds
BITS = 24  # hyperplanes of a projection order
BLOCK = 128  # neighbours in an order, or sharers of a neighbour, compared with each other
GROUP_BLOCK = 512  # members of a group compared at a time
AUDITED = 512  # vectors compared with all others to measure recall
COPIED = 2048  # vectors of which a turned copy is searched for to measure recall
COPY = 1 << 62  # added to a vector's node for its turned copy; nodes of the table are smaller
RECALL = 0.995
MOST_ROUNDS = 30

FOUND = "node long, root long, near array<struct<other:long,cosine:double>>"


def unit_rows(column: pa.Array) -> np.ndarray:
    """Rows of a list column as unit vectors in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    largest = np.abs(rows).max(axis=1, keepdims=True)  # divided by first, so that squares stay finite
    rows = rows / largest
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def by_length(rows: pa.RecordBatch | pa.Table) -> Iterator[pa.RecordBatch | pa.Table]:
    """The rows parted by the length of their vectors."""
    lengths = pc.list_value_length(rows["vector"])
    for length in pc.unique(lengths):
        yield rows.filter(pc.equal(lengths, length))


@lru_cache(maxsize=8)
def hyperplanes(length: int, count: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).standard_normal((length, count))


def by_key(batches: Iterator[pa.RecordBatch], keys: list[str], most: int) -> Iterator[pa.Table]:
    """Runs of rows with equal keys from sorted batches, in tables of at most ``most`` rows."""
    kept = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = rows if kept is None else pa.concat_tables([kept, rows])
        values = [rows[key].to_numpy() for key in keys]
        changed = np.any([v[1:] != v[:-1] for v in values], axis=0) if len(rows) > 1 else np.zeros(0, dtype=bool)
        starts = [0, *(np.flatnonzero(changed) + 1)]
        for start, end in zip(starts, starts[1:]):
            yield from (rows.slice(at, min(most, end - at)) for at in range(start, end, most))
        last = starts[-1]
        while len(rows) - last >= 2 * most:
            yield rows.slice(last, most)
            last += most
        kept = rows.slice(last)
    if kept is not None and len(kept):
        yield from (kept.slice(at, most) for at in range(0, len(kept), most))


def compare(rows: pa.Table, threshold: float, room: int) -> pa.RecordBatch | None:
    """Compare all pairs of ``rows`` (node, vector, worst).

    Gives for each node its nearest others that beat the worst in its list, ``LIST`` of
    them or ``room`` if those are all links, and the smallest row it is linked to,
    directly or over other rows. Turned copies link no other rows with each other.
    """
    nodes, first = np.unique(rows["node"].to_numpy(), return_index=True)
    if len(nodes) < 2:
        return None
    vectors = unit_rows(rows["vector"].take(pa.array(first)))
    worst = rows["worst"].to_numpy()[first]
    cosine = vectors @ vectors.T
    np.fill_diagonal(cosine, -2)
    linked, label = (cosine >= threshold) & (nodes < COPY), np.arange(len(nodes))
    while linked.any():
        lowest = np.minimum(label, np.where(linked, label, len(nodes)).min(axis=1))
        if (lowest == label).all():
            break
        label = lowest
    best = np.argsort(-cosine, axis=1)[:, : min(room, len(nodes) - 1)]
    near = np.take_along_axis(cosine, best, axis=1)
    full = (near[:, :LIST] >= threshold).all(axis=1)
    better = (near > worst[:, None]) & (full[:, None] | (np.arange(near.shape[1]) < LIST))
    used = better.any(axis=1) | (label != np.arange(len(nodes)))
    if not used.any():
        return None
    offsets = np.concatenate([[0], np.cumsum(better[used].sum(axis=1))]).astype(np.int32)
    pairs = pa.StructArray.from_arrays([pa.array(nodes[best[used]][better[used]]), pa.array(near[used][better[used]])], ["other", "cosine"])
    return pa.RecordBatch.from_arrays(
        [pa.array(nodes[used]), pa.array(nodes[label[used]]), pa.ListArray.from_arrays(pa.array(offsets), pairs)], ["node", "root", "near"]
    )


def compared(rows: DataFrame, keys: list[str], threshold: float, room: int) -> DataFrame:
    """Compare the rows that share ``keys``; rows must be sorted by them within partitions."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in by_key(batches, keys, BLOCK):
            found = compare(block, threshold, room)
            if found is not None:
                yield found

    return rows.select(*keys, "node", "vector", "worst").mapInArrow(run, FOUND)


def projection_orders(vectors: DataFrame, seed: int) -> DataFrame:
    """Each vector once per order, with its place in the order: the signs of random projections.

    Vectors of each length have orders of their own.
    """

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in by_length(whole)):
            unit = unit_rows(batch["vector"])
            signs = (unit @ hyperplanes(unit.shape[1], ORDERS * BITS, seed) > 0).reshape(len(batch), ORDERS, BITS)
            codes = signs @ (1 << np.arange(BITS, dtype=np.int64)[::-1])
            places = pa.ListArray.from_arrays(pa.array(np.arange(0, codes.size + 1, ORDERS, dtype=np.int32)), pa.array(codes.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, places], [*batch.schema.names, "places"])

    kind = vectors.schema["vector"].dataType.simpleString()
    placed = vectors.mapInArrow(place, f"node long, vector {kind}, worst double, places array<long>")
    placed = placed.select("node", "vector", "worst", F.posexplode("places").alias("order", "place"))
    return placed.withColumn("order", F.size("vector").cast("long") * ORDERS + F.col("order"))


def room_in_list(links: Column, room: int) -> Column:
    """Length of a list that holds ``links`` links: ``room`` if they fill a usual one."""
    return F.when(links >= LIST, room).otherwise(LIST)


def shortlist(found: DataFrame, threshold: float, room: int) -> DataFrame:
    """The ``LIST`` nearest others of each node, or the ``room`` nearest if those are all links."""
    node = Window.partitionBy("node")
    once = found.groupBy("node", "other").agg(F.max("cosine").alias("cosine"))  # its last digits differ between blocks
    ranked = once.withColumns(
        {"_rank": F.row_number().over(node.orderBy(F.desc("cosine"), "other")), "_links": F.count_if(F.col("cosine") >= threshold).over(node)}
    )
    return ranked.where(F.col("_rank") <= room_in_list(F.col("_links"), room)).drop("_rank", "_links")


def neighbours_of_neighbours(vectors: DataFrame, lists: DataFrame, threshold: float, room: int, turn: int) -> DataFrame:
    """Compare vectors that share a neighbour.

    A vector that very many have as a neighbour has its sharers dealt into blocks, anew
    in every turn, so that none gathers in one task.
    """
    shares = lists.select(F.col("other").alias("hub"), F.col("node").alias("member")).unionByName(
        lists.select(F.col("node").alias("hub"), F.col("other").alias("member"))
    )
    shares = settle(shares.distinct())
    crowded = shares.groupBy("hub").count().where(F.col("count") > BLOCK)
    parts = F.ceil(F.coalesce("count", F.lit(1)) / BLOCK)
    shares = shares.join(crowded, "hub", "left").select("hub", "member", F.pmod(F.xxhash64("member", F.lit(turn)), parts).alias("part"))
    most = room_in_list(F.count_if(F.col("cosine") >= threshold), room)
    full = lists.groupBy("node").agg(F.when(F.count("*") >= most, F.min("cosine")).otherwise(-1.0).alias("worst"))
    known = vectors.drop("worst").join(full, "node", "left").withColumn("worst", F.coalesce("worst", F.lit(-1.0)))
    rows = shares.join(settle(known), F.col("member") == F.col("node")).repartition("hub", "part")
    return compared(rows.sortWithinPartitions("hub", "part"), ["hub", "part"], threshold, room)


def links_within_groups(vectors: DataFrame, groups: DataFrame, threshold: float) -> DataFrame:
    """(node, n): rows linked to each grouped node, copies counted and the node's own left out.

    Groups are cut into blocks and every two blocks of a group are compared in a task of
    their own.
    """
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / GROUP_BLOCK).alias("blocks"))
    members = groups.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("with")
    members = members.select("node", "component", "block", other).withColumns({"low": F.least("block", "with"), "high": F.greatest("block", "with")})
    keys = ["component", "low", "high"]
    rows = members.join(vectors, "node").repartition(*keys).sortWithinPartitions(*keys)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pair in by_key(batches, keys, 1 << 30):
            unit, copies, block = unit_rows(pair["vector"]), pair["copies"].to_numpy(), pair["block"].to_numpy()
            low, high = pair["low"][0].as_py(), pair["high"][0].as_py()
            linked = np.zeros(len(pair), dtype=np.int64)
            for mine, theirs in {(low, high), (high, low)}:
                a, b = block == mine, block == theirs
                linked[a] = (unit[a] @ unit[b].T >= threshold) @ copies[b]
                if mine == theirs:  # the node itself, whatever its cosine was rounded to
                    own = np.einsum("ij,ij->i", unit[a], unit[a]) >= threshold
                    linked[a] -= own * copies[a]
            yield pa.RecordBatch.from_arrays([pair["node"].combine_chunks(), pa.array(linked)], ["node", "n"])

    counted = rows.select(*keys, "node", "block", "vector", "copies").mapInArrow(count, "node long, n long")
    return counted.groupBy("node").agg(F.sum("n").alias("n"))


def turned_copies(vectors: DataFrame, threshold: float) -> DataFrame:
    """Copies of a sample of vectors, turned in random directions to just above ``threshold``."""
    aim = threshold + (1 - threshold) / 1000  # so that rounding leaves them linked

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random = np.random.default_rng(0)
        for batch in (part for whole in batches for part in by_length(whole)):
            unit = unit_rows(batch["vector"])
            aside = random.standard_normal(unit.shape)
            aside -= np.einsum("ij,ij->i", aside, unit)[:, None] * unit
            aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), np.finfo(float).tiny)
            turned = pa.array(list(aim * unit + np.sqrt(1 - aim * aim) * aside)).cast(batch.schema.field("vector").type)
            linked = np.einsum("ij,ij->i", unit_rows(turned), unit) >= threshold
            copies = pa.RecordBatch.from_arrays([pa.array(batch["node"].to_numpy() + COPY), turned, batch["worst"]], batch.schema.names)
            yield copies.filter(pa.array(linked))

    return vectors.orderBy(F.xxhash64("node", F.lit("copy"))).limit(COPIED).mapInArrow(turn, vectors.schema)


def recall_of_copies(copies: DataFrame, links: DataFrame, groups: DataFrame) -> float:
    """Share of the turned copies that were linked to the group of their original."""
    found = links.where(F.col("a") >= COPY).select((F.col("a") - COPY).alias("original"), F.col("b").alias("node")).distinct()
    found = found.join(groups, "node", "left").select("original", F.coalesce("component", "node").alias("reached"))
    found = found.join(groups.withColumnRenamed("node", "original"), "original", "left")
    hits = found.where(F.col("reached") == F.coalesce("component", "original")).select("original").distinct().count()
    total = copies.count()
    return hits / total if total else 1.0


def measured_recall(vectors: DataFrame, groups: DataFrame, threshold: float) -> float:
    """Share of the links of a sample of vectors that lie within one group."""
    known = vectors.join(groups, "node", "left").select("node", "vector", F.coalesce("component", "node").alias("component"))
    sample = known.orderBy(F.xxhash64("node")).limit(AUDITED).toArrow()
    sampled = [(unit_rows(part["vector"]), part["node"].to_numpy(), part["component"].to_numpy()) for part in by_length(sample)]
    sampled = {part[0].shape[1]: part for part in sampled}

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in by_length(whole)):
            rows = unit_rows(batch["vector"])
            if rows.shape[1] in sampled:
                unit, own, component = sampled[rows.shape[1]]
                linked = (rows @ unit.T >= threshold) & (batch["node"].to_numpy()[:, None] != own)
                found = linked & (batch["component"].to_numpy()[:, None] == component)
                yield pa.RecordBatch.from_arrays([pa.array([int(linked.sum())]), pa.array([int(found.sum())])], ["links", "found"])

    links, found = known.mapInArrow(audit, "links long, found long").agg(F.sum("links"), F.sum("found")).first()
    return found / links if links else 1.0


def usable(embedding: str) -> Column:
    """Whether a vector has a direction: not null or zero, and all components finite numbers."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(embedding, finite) & F.exists(embedding, lambda x: x != 0), F.lit(False))


def near_duplicate_vectors(embeddings: DataFrame, threshold: float = 0.95, recall: float = RECALL) -> DataFrame:
    """Link vectors (vec_id, embedding) whose cosine is at least ``threshold``.

    Returns per row vec_id, n_links (other rows linked directly), component_id (smallest
    vec_id reachable over links) and kept (whether it is its component's smallest).

    Vectors that are null, zero or hold null or non-finite components link with nothing.
    Others link with those of their own length. Equal vectors are compared once and link
    with each other; repeated rows count as rows. An empty table gives no rows; other
    columns are ignored. Fails if the share of links found stays below ``recall``.
    """
    if embeddings.where(usable("embedding")).isEmpty():
        return embeddings.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    kind = "array<float>" if embeddings.schema["embedding"].dataType.simpleString() == "array<float>" else "array<double>"
    rows = embeddings.select("vec_id", F.when(usable("embedding"), F.col("embedding")).cast(kind).alias("vector"))
    classes = rows.where("vector is not null").groupBy("vector").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    classes = settle(classes.withColumn("node", F.monotonically_increasing_id()))
    own = classes.select("node", "vector", F.lit(-1.0).alias("worst"))
    copies = settle(turned_copies(own, threshold))
    vectors = own.unionByName(copies)

    lists = links = groups = None
    for turn in range(MOST_ROUNDS):
        room = min(LIST << turn + 1, BLOCK)
        orders = settle(projection_orders(vectors, seed=turn))
        near = orders.repartitionByRange("order", "place", F.xxhash64("node", F.lit(turn))).sortWithinPartitions("order", "place")
        for search in (lambda: compared(near, ["order"], threshold, room), *[lambda: neighbours_of_neighbours(vectors, lists, threshold, room, turn)] * 2):
            found = settle(search())
            pairs = found.select("node", F.explode("near").alias("near")).select("node", "near.*")
            lists = settle(shortlist(pairs if lists is None else lists.unionByName(pairs), threshold, room))
            joined = found.where("node <> root").select(F.col("node").alias("a"), F.col("root").alias("b"))
            links = joined if links is None else links.unionByName(joined)
        groups = settle(connected_components(links.where(F.col("a") < COPY)))
        reached = min(recall_of_copies(copies, links, groups), measured_recall(own, groups, threshold))
        if reached >= recall:
            break
    else:
        raise RuntimeError(f"Only {reached:.4f} of the links were found in {MOST_ROUNDS} rounds, {recall} were asked for")

    counts = links_within_groups(classes.select("node", "vector", "copies"), groups, threshold)
    named = classes.join(groups, "node", "left").join(counts, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    named = named.join(smallest, "component").select("vector", "component_id", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    result = rows.join(settle(named), "vector", "left").withColumn("component_id", F.coalesce("component_id", "vec_id"))
    return result.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), "component_id", F.expr("vec_id <=> component_id").alias("kept"))
