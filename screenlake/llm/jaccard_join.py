"""Group documents by the Jaccard similarity of their word shingles: an exact join in the metric space of sets.

Sets that are alike agree entirely on at least one of a number of hash-chosen parts, so documents are tied into regions
by the hashes of their parts. A passage that very many documents share can tie unlike sets into one large region, which
the rarest shingles of its sets take apart. A region that is still too large for one task is divided among pivots: every
set goes to its nearest pivot and, by the triangle inequality, to each other pivot that could hold a set within reach.
Regions are divided again until they are small, and small regions are joined by exact intersection sizes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from screenlake.llm import hashing
from screenlake.llm.blocks import buckets_of, unpack
from screenlake.llm.components import components
from screenlake.llm.storage import saved

SALT = np.uint64(0xD1B54A32D192ED03)


class Sets:
    """Distinct shingle hashes of each row of a text column: values[bounds[k]:bounds[k + 1]], ascending."""

    def __init__(self, column: pa.ChunkedArray | pa.Array, size: int):
        found = hashing.words(*hashing.utf8(column), lower=True)
        hashes, starts = hashing.windows(found, size)
        rows = found.rows[starts]
        counts = np.bincount(found.rows, minlength=len(column))
        for few in range(1, size):
            short, at = hashing.windows(found, few)
            own = counts[found.rows[at]] == few
            hashes, rows = np.concatenate([hashes, short[own]]), np.concatenate([rows, found.rows[at][own]])
        order = np.lexsort((hashes, rows))
        hashes, rows = hashes[order], rows[order]
        new = np.ones(len(rows), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
        self.values, self.rows = hashes[new], rows[new]
        self.bounds = np.searchsorted(self.rows, np.arange(len(column) + 1))
        self.sizes = np.diff(self.bounds)

    def __getitem__(self, k: int) -> np.ndarray:
        return self.values[self.bounds[k] : self.bounds[k + 1]]

    def nodes(self) -> np.ndarray:
        """One number for each set; equal sets have equal numbers."""
        sums = np.zeros(len(self.sizes), np.uint64)
        np.add.at(sums, self.rows, hashing.mixed(self.values ^ SALT))
        return hashing.mixed(sums + self.sizes.astype(np.uint64)).view(np.int64)

    def sketches(self) -> list[bytes]:
        """About as many bits as elements, a power of two: each tells whether an odd number of elements falls on it."""
        bits = 2 ** np.ceil(np.log2(np.maximum(self.sizes, 64))).astype(np.int64)
        ends = np.cumsum(bits)
        places = (ends - bits)[self.rows] + (hashing.mixed(self.values ^ SALT) & (bits[self.rows] - 1).astype(np.uint64)).astype(np.int64)
        odd = np.packbits(np.bincount(places, minlength=int(bits.sum())) & 1, bitorder="little")
        return [odd[(end - size) // 8 : end // 8].tobytes() for end, size in zip(ends.tolist(), bits.tolist())]


def part_keys(sets: Sets, nodes: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Keys and their nodes, such that any two sets that are alike share a key.

    Two sets of sizes a and b that are alike differ in at most (a + b)(1 - s)/(1 + s) elements. Sets of one size class
    and the next are cut into more parts than that, so at least one part is equal in both. A set with too many empty
    parts for this to hold adds its smallest elements, of which two such sets share one.
    """
    keys, owners = [], []
    filled = np.flatnonzero(sets.sizes)
    step = -math.log(similarity)
    spread = hashing.mixed(sets.values + SALT)
    for above in (0, 1):
        classes = np.floor(np.log(np.maximum(sets.sizes, 1)) / step + 1e-9).astype(np.int64) + above
        largest = np.exp((classes + 1) * step) * (1 + 1e-9)
        apart = np.floor(2 * largest * (1 - similarity) / (1 + similarity) + 1e-9).astype(np.int64)
        parts = np.where(apart > 0, apart + apart // 16 + 3, 1)
        parts[sets.sizes == 0] = 0
        base = np.cumsum(parts) - parts
        slots = base[sets.rows] + ((spread >> np.uint64(32)) % parts[sets.rows].astype(np.uint64)).astype(np.int64)
        sums, held = np.zeros(int(parts.sum()), np.uint64), np.zeros(int(parts.sum()), bool)
        np.add.at(sums, slots, spread)
        held[slots] = True
        owner = np.repeat(np.arange(len(parts)), parts)
        place = np.arange(len(owner)) - base[owner]
        label = (classes[owner] * (1 << 32) + place).astype(np.uint64)
        keys.append(hashing.mixed(sums + hashing.mixed(label))[held])
        owners.append(owner[held])
        sparse = filled[np.bincount(owner[held], minlength=len(parts))[filled] <= apart[filled]]
        for k in sparse:
            few = sets[k][: apart[k] + 1]
            keys.append(hashing.mixed(few ^ np.uint64(classes[k] + 1)))
            owners.append(np.full(len(few), k))
    return np.concatenate(keys), nodes[np.concatenate(owners)]


def grouped(keys: np.ndarray, nodes: np.ndarray, *more: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct pairs of key and node in order, and each key's first pair and number of pairs."""
    order = np.lexsort((nodes, keys))
    keys, nodes = keys[order], nodes[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (nodes[1:] != nodes[:-1])
    more = [np.logical_or.reduceat(x[order], np.flatnonzero(new)) if len(x) else x for x in more]
    keys, nodes = keys[new], nodes[new]
    firsts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys, nodes, firsts, np.diff(np.append(firsts, len(keys))), *more


def candidate_links(docs: DataFrame, size: int, similarity: float, buckets: int, few: int = 32) -> DataFrame:
    """Links (a, b, sure) between sets that share a key.

    Up to `few` sets with one key are linked with each other, and links that are not sure may be dropped if their ends
    prove unlike. More sets are tied to the first of them by sure links, already where they are met, so that a key of
    very many sets sends one entry for each slice of documents.
    """

    def announce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in hashing.portions(batch, "text"):
                sets = Sets(rows["text"], size)
                keys, nodes, firsts, counts = grouped(*part_keys(sets, sets.nodes(), similarity))
                many = np.repeat(counts > few, counts)
                heads = np.repeat(nodes[firsts], counts)
                a, b = heads[many], nodes[many]
                sent = ~many
                sent[firsts] = True
                keys, nodes, many = keys[sent], nodes[sent], many[sent]
                cuts = buckets_of(keys, buckets)
                kept = np.flatnonzero(np.diff(cuts))
                # A bucket fixes the high bits of its keys. Half a key tells them apart well enough, as candidates are checked.
                packed = [[x[cuts[k] : cuts[k + 1]].tobytes() for k in kept] for x in (keys.astype(np.uint32), nodes, many)]
                # Links found here go to a bucket below zero, where they only pass through.
                yield pa.RecordBatch.from_pydict({
                    "bucket": [*kept.tolist(), -1 - int(keys[0] % np.uint64(buckets)) if len(keys) else -1],
                    "keys": pa.array([*packed[0], a.tobytes()], pa.binary()), "nodes": pa.array([*packed[1], b.tobytes()], pa.binary()),
                    "many": pa.array([*packed[2], b""], pa.binary())})

    def link(table: pa.Table) -> pa.Table:
        known = table["bucket"][0].as_py() < 0
        keys = np.concatenate(unpack(table["keys"], np.int64 if known else np.uint32))
        nodes = np.concatenate(unpack(table["nodes"], np.int64))
        if known:
            return pa.table({"a": keys, "b": nodes, "sure": np.ones(len(keys), bool)})
        keys, nodes, firsts, counts, many = grouped(keys, nodes, np.concatenate(unpack(table["many"], bool)))
        many = (np.logical_or.reduceat(many, firsts) if len(firsts) else many) | (counts > few)
        tied = np.repeat(many, counts)
        a, b = [np.repeat(nodes[firsts], counts)[tied]], [nodes[tied]]
        sure = len(a[0])
        for count in range(2, few + 1):
            at = firsts[(counts == count) & ~many]
            one, other = np.triu_indices(count, 1)
            a.append(nodes[at[:, None] + one].ravel())
            b.append(nodes[at[:, None] + other].ravel())
        a, b = np.concatenate(a), np.concatenate(b)
        links = np.unique(np.stack([a, b, np.arange(len(a)) < sure]), axis=1)
        return pa.table({"a": links[0], "b": links[1], "sure": links[2] > 0})

    return (docs.select("text").mapInArrow(announce, "bucket long, keys binary, nodes binary, many binary")
            .groupBy("bucket").applyInArrow(link, "a long, b long, sure boolean"))


def likely(links: DataFrame, sketches: DataFrame, similarity: float) -> DataFrame:
    """Links without those whose ends are surely unlike, by their sketches (node, n_shingles, sketch).

    Each element flips one bit of a set's sketch, so two sets differ in at least as many elements as sketches in bits.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for one, other, total in zip(batch["one"].to_pylist(), batch["other"].to_pylist(), batch["total"].to_pylist()):
                bits = 8 * min(len(one), len(other))
                apart = (folded(one, bits) ^ folded(other, bits)).bit_count()
                kept.append(apart <= total * (1 - similarity) / (1 + similarity) + 1e-9)
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    unsure = links.where("not sure").select("a", "b").distinct()
    ends = [sketches.select(F.col("node").alias(end), F.col("n_shingles").alias(f"n_{end}"), F.col("sketch").alias(name)) for end, name in (("a", "one"), ("b", "other"))]
    checked = (unsure.join(ends[0], "a").join(ends[1], "b").select("a", "b", "one", "other", (F.col("n_a") + F.col("n_b")).alias("total"))
               .mapInArrow(compare, "a long, b long"))
    return links.where("sure").select("a", "b").unionByName(checked)


def folded(sketch: bytes, bits: int) -> int:
    """A sketch as it would be with fewer bits."""
    value, size = int.from_bytes(sketch, "little"), 8 * len(sketch)
    while size > bits:
        size //= 2
        value = value >> size ^ value & (1 << size) - 1
    return value


def texts_of(docs: DataFrame, wanted: DataFrame, size: int, most: int = 1 << 26) -> DataFrame:
    """Rows (id, node, text) of docs (id, text): all whose node is in wanted, and hardly any others.

    Most texts are like no other and needn't be moved. Each wanted node sets one of up to `most` bits, which every task
    looks up before it passes a text on. Where very many nodes share these bits, more texts pass, but none is lost.
    """
    bits = 64
    while bits < min(most, 64 * wanted.count()):
        bits *= 2
    slots = wanted.select(F.col("node").bitwiseAND(F.lit(bits - 1)).alias("slot"))
    words = slots.groupBy(F.expr("slot div 64").alias("word")).agg(F.expr("bit_or(shiftleft(1L, int(slot % 64)))").alias("held")).toArrow()
    held = np.zeros(bits // 64, np.int64)
    held[words["word"].to_numpy()] = words["held"].to_numpy()

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in hashing.portions(batch, "text"):
                nodes = Sets(rows["text"], size).nodes()
                slot = nodes & (bits - 1)
                at = np.flatnonzero(held[slot >> 6] >> (slot & 63) & 1)
                found = rows.take(pa.array(at))
                yield pa.RecordBatch.from_pydict({"id": found["id"], "node": nodes[at], "text": found["text"]})

    return docs.select("id", "text").mapInArrow(keyed, f"id {dict(docs.dtypes)['id']}, node long, text string")


def linked(sets: Sets, rows: np.ndarray, similarity: float) -> np.ndarray:
    """For each of the given rows, the first of them that links of the similarity lead to."""
    values = np.concatenate([sets[k] for k in rows])
    owner = np.repeat(np.arange(len(rows)), sets.sizes[rows])
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    number = np.cumsum(new) - 1
    shared = np.bincount(number)[number] > 1
    number, owner = number[shared], owner[shared]
    common = np.zeros((len(rows), len(rows)), np.float32)
    wide = 2048
    cuts = np.searchsorted(number, np.arange(0, (number[-1] if len(number) else 0) + wide + 1, wide))
    for a, b in zip(cuts[:-1], cuts[1:]):
        if a < b:
            columns = np.unique(number[a:b], return_inverse=True)[1]
            held = np.zeros((len(rows), int(columns.max()) + 1), np.float32)
            held[owner[a:b], columns] = 1
            common += held @ held.T
    sizes = sets.sizes[rows]
    percent = round(similarity * 100)
    alike = 100 * common.astype(np.int64) >= percent * (sizes[:, None] + sizes[None, :] - common.astype(np.int64))
    labels = np.full(len(rows), -1)
    for k in range(len(rows)):
        if labels[k] < 0:
            frontier = np.array([k])
            while len(frontier):
                labels[frontier] = k
                frontier = np.flatnonzero(alike[frontier].any(axis=0) & (labels < 0))
    return labels


def rare_links(members: DataFrame, size: int, similarity: float, few: int = 32) -> DataFrame:
    """Links (a, b, sure) that tie together all sets that are alike, by the rarest shingles of each member (node, text).

    With all shingles in one order, the first that two sets share stands near the start of both: if they are alike, at
    most as many stand before it as a set may have for itself. Rare ones come first, so common passages tie nothing.
    As in candidate_links, up to `few` sets are linked with each other, and such links may be dropped if their ends prove
    unlike. So chains of sets that share a rare shingle each don't grow together as documents are added.
    """

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in hashing.portions(batch, "text"):
                sets = Sets(rows["text"], size)
                yield pa.RecordBatch.from_pydict({"node": rows["node"].take(pa.array(sets.rows)), "size": sets.sizes[sets.rows], "shingle": sets.values.view(np.int64)})

    held = members.select("node", "text").mapInArrow(shingles, "node long, size long, shingle long")
    shared = held.groupBy("shingle").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    own = Window.partitionBy("node")
    # Shingles that only one set holds come first of all and need no rows here.
    place = F.col("size") - F.count(F.lit(1)).over(own) + F.row_number().over(own.orderBy("holders", "shingle"))
    needed = F.ceil(F.col("size") * round(similarity * 100) / 100 - 1e-9)
    early = held.join(shared, "shingle").withColumn("place", place).where(F.col("place") <= F.col("size") - needed + 1)
    early = saved(early.select("shingle", "node"), "early")
    heads = early.groupBy("shingle").agg(F.min("node").alias("b"), F.count(F.lit(1)).alias("sets")).where("sets > 1")
    tied = early.join(heads.where(F.col("sets") > few), "shingle").select(F.col("node").alias("a"), "b", F.lit(True).alias("sure"))
    met = early.join(heads.where(F.col("sets") <= few), "shingle").groupBy("shingle").agg(F.collect_list("node").alias("nodes"))
    pairs = (met.select("nodes", F.explode("nodes").alias("a"))
             .select("a", F.explode(F.filter("nodes", lambda node: node > F.col("a"))).alias("b"), F.lit(False).alias("sure")))
    return tied.unionByName(pairs)


def divided(members: DataFrame, size: int, similarity: float, pivots: int) -> DataFrame:
    """Members (region, node, text) of large regions, dealt to the neighbourhoods of a few pivots of each region."""
    by_hash = Window.partitionBy("region").orderBy(F.xxhash64("node", "region"), "node")
    centres = (members.withColumn("rank", F.row_number().over(by_hash)).where(F.col("rank") <= pivots)
               .groupBy("region").agg(F.sort_array(F.collect_list("text")).alias("centres")))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in hashing.portions(batch, "text"):
                sets, known = Sets(rows["text"], size), {}
                regions, at = rows["region"].to_pylist(), [[], []]
                for k, region in enumerate(regions):
                    if region not in known:
                        own = Sets(rows["centres"][k].values, size)
                        known[region] = [own[j] for j in range(len(own.sizes))]
                    common = np.array([np.isin(sets[k], centre, assume_unique=True).sum() for centre in known[region]])
                    sizes = np.array([len(centre) for centre in known[region]])
                    away = 1 - common / (sets.sizes[k] + sizes - common)
                    near = np.flatnonzero(away <= away.min() + 2 * (1 - similarity) + 1e-9)
                    at[0] += [k] * len(near)
                    at[1] += near.tolist()
                taken = rows.select(["region", "node", "text"]).take(pa.array(at[0], pa.int64()))
                yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(at[1], pa.int64())], ["region", "node", "text", "centre"])

    dealt = members.join(centres, "region").mapInArrow(deal, "region long, node long, text string, centre long")
    return dealt.select(F.xxhash64("region", "centre").alias("region"), "node", "text", F.col("region").alias("parent"))


def paired_blocks(members: DataFrame, count: str, limit: int) -> DataFrame:
    """Members of dense regions, dealt so that any two of a region meet in one of its pairs of blocks."""
    blocks = F.ceil(2 * F.col(count) / limit)
    own = F.pmod(F.xxhash64("node"), blocks)
    other = F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))
    return (members.withColumn("own", own).withColumn("other", other)
            .select(F.xxhash64("region", F.least("own", "other"), F.greatest("own", "other")).alias("region"), "node", "text"))


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, similarity: float = 0.9,
                   region_limit: int = 2000, pivots: int = 16, bucket_bytes: int = 4 << 20) -> DataFrame:
    """Per document: its id, n_shingles and component_id, the smallest id that links lead to from it.

    A document's set holds its distinct runs of `shingle` words, with A-Z in lower case; one with fewer words has them
    all as its only run. Two documents link when their sets' Jaccard similarity is at least `similarity`, a whole number
    of per cent. A document without words, or null, links with nothing and keeps its own id. Rows that share an id are
    separate documents. A null id is never the smallest. Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    buckets = max(1, math.ceil((docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / bucket_bytes))
    kind = dict(docs.dtypes)["id"]

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in hashing.portions(batch, "text"):
                sets = Sets(rows["text"], shingle)
                yield pa.RecordBatch.from_pydict({"id": rows["id"], "n_shingles": sets.sizes, "node": sets.nodes(), "sketch": pa.array(sets.sketches(), pa.binary())})

    def join(table: pa.Table) -> pa.Table:
        table = table.sort_by("region")
        regions, nodes, sets = table["region"].to_numpy(), table["node"].to_numpy(), Sets(table["text"], shingle)
        a, b = [], []
        for rows in np.split(np.arange(len(regions)), np.flatnonzero(np.diff(regions)) + 1):
            labels = linked(sets, rows, similarity)
            a.append(nodes[rows])
            b.append(nodes[rows[labels]])
        return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})

    profiles = saved(docs.mapInArrow(profile, f"id {kind}, n_shingles long, node long, sketch binary"), "profiles")
    links = saved(candidate_links(docs, shingle, similarity, buckets), "links")
    sketches = profiles.groupBy("node").agg(F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"))
    regions = components(likely(links, sketches, similarity)).withColumnRenamed("component", "region")
    # One document stands for all that have its set. Its id alone may belong to rows with other sets, or be null.
    chosen = profiles.groupBy("node").agg(F.min("id").alias("first")).join(regions, "node")
    # Tables of a few numbers a set are written first, so that Spark knows their size when it plans a join with the texts.
    chosen = saved(chosen, "chosen")
    texts = texts_of(docs, chosen, shingle).join(chosen, "node").where(F.col("id").eqNullSafe(F.col("first")))
    members = saved(texts.select("region", "node", "text").dropDuplicates(["region", "node"]), "members")
    joined, sized = [], members.groupBy("region").count()
    tied = saved(sized.where(F.col("count") > region_limit), "regions")
    if not tied.isEmpty():
        mixed = members.join(tied, "region", "left_semi").select("node", "text")
        parts = components(likely(saved(rare_links(mixed, shingle, similarity), "links"), sketches, similarity)).withColumnRenamed("component", "region")
        members = saved(members.join(tied, "region", "left_anti").unionByName(mixed.join(parts, "node")), "members")
        sized = members.groupBy("region").count()
    while True:
        large = saved(sized.where(F.col("count") > region_limit), "regions")
        joined.append(members.join(large, "region", "left_anti").select("region", "node", "text"))
        if large.isEmpty():
            break
        parents = large.select(F.col("region").alias("parent"), F.col("count").alias("before"))
        parts = saved(divided(members.join(large, "region", "left_semi").select("region", "node", "text"), shingle, similarity, pivots), "members")
        sized = parts.groupBy("region", "parent").count().join(parents, "parent")
        dense = sized.where((F.col("count") > region_limit) & (F.col("count") > 0.8 * F.col("before"))).select("region", "count")
        joined.append(paired_blocks(parts.join(dense, "region"), "count", region_limit))
        members = parts.join(dense, "region", "left_anti")
        sized = sized.join(dense, "region", "left_anti").select("region", "count")
    together = joined[0]
    for more in joined[1:]:
        together = together.unionByName(more)
    links = (together.withColumn("shard", F.pmod(F.xxhash64("region"), F.lit(buckets)))
             .groupBy("shard").applyInArrow(join, "a long, b long"))
    groups = profiles.where("n_shingles > 0").join(components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = groups.groupBy("component").agg(F.min("id").alias("component_id"))
    found = groups.join(smallest, "component").select("id", "n_shingles", "component_id")
    alone = profiles.where("n_shingles = 0").select("id", "n_shingles", F.col("id").alias("component_id"))
    return found.unionByName(alone).withColumnRenamed("id", id_col)
