"""Near-duplicate documents: multisets of word shingles that overlap by 80 % or more.

Texts with the same words are first collapsed to one. BagMinHash signatures of
the others are cut into bands, and texts that share a band are candidates.
Inside a band only the links to one pivot are tried, never all pairs, and every
link is verified on the shingles themselves. Classes are the connected
components of the verified links; further passes with other pivots look for
links between different classes that still share a band. The texts of bands that
stay mixed are tried with the plainest text that has a passage in common with
them, then joined on their rarest shingles, of which two near copies share at
least one, so no link between them is missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evalspark.llm.bag_minhash import signatures
from evalspark.llm.common import corpus_table, map_batches, ship_package, written
from evalspark.llm.components import connected_components
from evalspark.llm.words import as_texts, bounds, mixed, row_ranges, slices, word_hashes

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 24, 5
PASSES = 2
SLOTS = 1 << 20
COMMON = 16
MOST_COMMON = 20_000_000
SORTED_SHINGLES = 250_000
SKETCH = ["sketch0", "sketch1", "sketch2", "sketch3"]
SIGNED = "row long, doc_id long, copy1 long, copy2 long, bands array<long>, shingles array<int>"


def shingle_hashes(words: np.ndarray, counts: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words in each text, and their number by text.

    A text with fewer words has one shingle, all its words; one without words has none.
    """
    ends = np.cumsum(counts)
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    at = np.repeat(ends - counts - (np.cumsum(n) - n), n) + np.arange(int(n.sum()))
    last = np.repeat(ends, n)
    value = np.zeros(len(at), np.uint64)
    for k in range(size):
        inside = at + k < last
        word = words[np.minimum(at + k, len(words) - 1)] if len(words) else words
        value = mixed(value * np.uint64(3) + np.where(inside, word, np.uint64(0)))
    return value, n


def text_marks(words: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    """Two independent 64-bit hashes of each text's sequence of words."""
    place = np.arange(len(words), dtype=np.uint64) - np.repeat((np.cumsum(counts) - counts).astype(np.uint64), counts)
    out = []
    for salt in (1, 2):
        parts = mixed(words * np.uint64(2 * salt + 1) + mixed(place + np.uint64(salt << 40)))
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(parts, dtype=np.uint64)])[bounds(counts)]
        out.append(mixed(total[1:] - total[:-1] + counts.astype(np.uint64)).view(np.int64))
    return out


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    row = TaskContext.get().partitionId() << 33
    for batch in batches:
        texts = as_texts(batch.column(1))
        for begin, end in slices(texts, 500_000):
            words, counts, _ = word_hashes(texts[begin:end])
            shingles, n = shingle_hashes(words, counts)
            owner = np.repeat(np.arange(end - begin), n)
            _, first, weight = np.unique(
                mixed(shingles + owner.astype(np.uint64)), return_index=True, return_counts=True
            )
            rows = signatures(owner[first], shingles[first], weight, end - begin, BANDS * ROWS)
            bands = np.zeros((end - begin, BANDS), np.uint64)
            for k in range(ROWS):
                bands = mixed(bands * np.uint64(5) + rows[:, k::ROWS] + np.arange(BANDS, dtype=np.uint64))
            n_bands = np.where(n > 0, BANDS, 0)
            copy1, copy2 = text_marks(words, counts)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(row + np.arange(end - begin)),
                    batch.column(0)[begin:end],
                    pa.array(copy1),
                    pa.array(copy2),
                    pa.ListArray.from_arrays(bounds(n_bands).astype(np.int32), bands[n > 0].ravel().view(np.int64)),
                    pa.ListArray.from_arrays(bounds(n).astype(np.int32), shingles.astype(np.uint32).view(np.int32)),
                ],
                ["row", "doc_id", "copy1", "copy2", "bands", "shingles"],
            )
            row += end - begin


def overlap(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two multisets."""
    values, where = np.unique(np.concatenate([a, b]), return_inverse=True)
    n = np.bincount(where[: len(a)], minlength=len(values)), np.bincount(where[len(a) :], minlength=len(values))
    return np.minimum(*n).sum() / max(1, np.maximum(*n).sum())


def verified(pairs: DataFrame, bags: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """The pairs ``(a, b)`` whose multisets in ``bags`` (node, shingles) overlap by ``least`` or more."""
    ship_package(pairs.sparkSession)

    @F.arrow_udf("double")
    def similarity(x: pa.Array, y: pa.Array) -> pa.Array:
        p, q = (c.flatten().to_numpy(zero_copy_only=False) for c in (x, y))
        i, j = (c.offsets.to_numpy() - c.offsets[0].as_py() for c in (x, y))
        return pa.array([overlap(p[i[k] : i[k + 1]], q[j[k] : j[k + 1]]) for k in range(len(x))], pa.float64())

    left = bags.select(F.col("node").alias("a"), F.col("shingles").alias("x"))
    right = bags.select(F.col("node").alias("b"), F.col("shingles").alias("y"))
    return pairs.join(left, "a").join(right, "b").where(similarity("x", "y") >= least).select("a", "b")


def _candidates(bands: DataFrame, turn: int) -> DataFrame:
    """Pairs of a text and the pivot of a band they share, if they are in different classes, with the bands they share."""
    order = F.col("node") if turn == 0 else F.xxhash64("node", F.lit(turn))
    pivots = (
        bands.groupBy("band")
        .agg(F.min_by("node", order).alias("b"), F.min_by("class", order).alias("pivot_class"), F.min("class").alias("low"), F.max("class").alias("high"))
        .where("low < high")
    )
    return bands.join(pivots, "band").where("class != pivot_class").groupBy(F.col("node").alias("a"), "b").count()


def _bags(batches: Iterator[pa.RecordBatch], size: int = 1_000_000) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Nodes, all their shingles, and each node's number of them, in parts of about ``size`` shingles."""
    for batch in batches:
        sizes = batch.column(1).value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        for begin, end in row_ranges(np.cumsum(sizes), size):
            shingles = batch.column(1)[begin:end].flatten().to_numpy(zero_copy_only=False).view(np.uint32)
            yield batch.column(0)[begin:end], shingles.astype(np.int64), sizes[begin:end]


def _slot_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(SLOTS, np.int64)
    for _, shingles, _ in _bags(batches):
        total += np.bincount(shingles % SLOTS, minlength=SLOTS)
    used = np.flatnonzero(total)
    for k in range(0, len(used), 200_000):
        part = used[k : k + 200_000]
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(total[part])], ["slot", "n"])


def shingle_use(bags: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """How often each slot of a fixed table is used by shingles, and the common shingles in ascending order.

    A shingle is common if it occurs more than ``COMMON`` times, or more than
    once in ``MOST_COMMON`` of all, which bounds how many there can be.
    """
    counts = map_batches(bags, _slot_counts, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    used = np.zeros(SLOTS, np.int64)
    used[counts["slot"].to_numpy()] = counts["n"].to_numpy()
    limit = max(COMMON, int(used.sum()) // MOST_COMMON)

    def in_full_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, shingles, _ in _bags(batches):
            found, n = np.unique(shingles[used[shingles % SLOTS] > limit], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], ["shingle", "n"])

    known = map_batches(bags, in_full_slots, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n")).where(F.col("n") > limit)
    return used, np.sort(known.select("shingle").toArrow()["shingle"].to_numpy())


def rare_shingles(bags: DataFrame, least: float) -> DataFrame:
    """So many of each text's rarest shingles that two texts alike by ``least`` share one: node, size, token, left, common, held, part and a sketch.

    Common shingles come last, the others are ordered by how often their slot is
    used, then by value. Any order that all texts share is right. Repeats of a
    shingle in a text are tokens of their own. ``left`` is the number of a text's
    shingles from this one on, ``part`` identifies the multiset of its common
    shingles, and ``held`` is their number. The bits of the sketch tell whether
    an odd number of the text's shingles falls on each of them, so two texts
    differ in at least as many shingles as their sketches do in bits.
    """
    used, common = shingle_use(bags)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for nodes, shingles, sizes in _bags(batches, SORTED_SHINGLES):
            owner = np.repeat(np.arange(len(sizes)), sizes)
            known = common[np.minimum(np.searchsorted(common, shingles), len(common) - 1)] == shingles if len(common) else np.zeros(len(shingles), bool)
            order = np.lexsort((shingles, used[shingles % SLOTS], known, owner))
            shingles, known, place = shingles[order], known[order], np.arange(len(order))
            new = np.append(True, (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1]))[: len(order)]
            repeat = place - np.maximum.accumulate(np.where(new, place, 0))
            token = mixed((shingles + (repeat << 32)).astype(np.uint64))
            total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(np.where(known, mixed(token), np.uint64(0)), dtype=np.uint64)])[bounds(sizes)]
            part = (total[1:] - total[:-1]).view(np.int64)
            wanted = sizes - np.ceil(least * sizes - 1e-6).astype(np.int64) + 1
            left = np.cumsum(sizes)[owner] - place
            at = np.flatnonzero(sizes[owner] - left < wanted[owner])
            who = owner[at]
            held = np.diff(bounds(known)[bounds(sizes)])
            columns = [nodes.take(pa.array(who)), sizes[who], token[at].view(np.int64), left[at], known[at], held[who], part[who]]
            bit = np.uint64(1) << (token >> np.uint64(56)) % np.uint64(64)
            for k in range(len(SKETCH)):
                odd = np.bitwise_xor.accumulate(np.append(np.uint64(0), np.where(token >> np.uint64(62) == k, bit, np.uint64(0))))[bounds(sizes)]
                columns.append((odd[1:] ^ odd[:-1]).view(np.int64)[who])
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["node", "size", "token", "left", "common", "held", "part", *SKETCH])

    schema = "node long, size long, token long, left long, common boolean, held long, part long"
    return map_batches(bags, rarest, ", ".join([schema, *(f"{name} long" for name in SKETCH)]))


def _can_be_alike(shared: Column, sizes: Column, least: float) -> Column:
    """Whether two texts with so many shingles together are alike if they share so many."""
    return shared * (1 + least) >= least * sizes - 1e-6


def _between_classes(tokens: DataFrame, pairs_of: list[tuple[str, str]], least: float) -> DataFrame:
    """Pairs of texts of different classes that share a token and can be alike.

    Two texts share nothing before the first token they have in common, so what
    is ``left`` from there on bounds what they share. So do their sketches, which
    tell apart texts that each lack another piece of what many texts hold.
    Of each pair, one text meets the first and the other the second condition of
    one of ``pairs_of``. The largest class of a token is never joined with itself.
    """
    by_class = tokens.groupBy("token", "class").agg(F.count("*").alias("n"))
    largest = by_class.groupBy("token").agg(F.max_by("class", F.struct("n", "class")).alias("largest"), F.count("*").alias("classes"))
    tokens = written(tokens.join(largest.where("classes > 1").select("token", "largest"), "token"), "tokens")
    sizes = F.col("size") + F.col("x_size")
    differ = sum((F.bit_count(F.col(name).bitwiseXOR(F.col(f"x_{name}"))) for name in SKETCH), F.lit(0))
    alike = _can_be_alike(F.least("left", "x_left"), sizes, least) & _can_be_alike((sizes - differ) / 2, sizes, least)
    alike &= F.col("class") != F.col("x_class")
    once = (F.col("class") == F.col("largest")) | (F.col("x") < F.col("node"))
    found = None
    for one, other in pairs_of:
        left = tokens.where(F.expr(one) & (F.col("class") != F.col("largest")))
        left = left.select("token", F.col("node").alias("x"), *(F.col(name).alias(f"x_{name}") for name in ["class", "size", "left", *SKETCH]))
        pairs = left.join(tokens.where(other), "token").where(alike & (once if len(pairs_of) == 1 else F.lit(True)))
        pairs = pairs.select(F.least("x", "node").alias("a"), F.greatest("x", "node").alias("b"))
        found = pairs if found is None else found.unionByName(pairs)
    return found


def with_plainest(rarest: DataFrame, classes: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` of a text and the plainest one of those about as long that share a common token with it.

    The plainest text has the fewest shingles that are not common, as the
    original of many versions has. Joined with it first, the versions need not be
    paired with each other. Pairs within a class are left out.
    """
    common = rarest.where("common").join(classes, "node")
    common = common.withColumn("scale", F.floor(F.log(F.col("size")) / math.log(1 / SIMILARITY)))
    order = F.struct(F.col("size") - F.col("held"), -F.col("size"), "node")
    plainest = common.groupBy("token", "scale").agg(F.min_by(F.struct("node", "class"), order).alias("plainest"))
    pairs = common.join(plainest, ["token", "scale"]).where("class != plainest.class")
    return pairs.select(F.least("node", "plainest.node").alias("a"), F.greatest("node", "plainest.node").alias("b")).distinct()


def untested_pairs(bags: DataFrame, classes: DataFrame, least: float = SIMILARITY, rarest: DataFrame | None = None) -> DataFrame:
    """Pairs ``(a, b)`` that join all texts in different classes that are alike by ``least``, if only through others.

    Two such texts share one of their rarest shingles. If it is not common, few
    texts hold it, and all of them are paired. If it is, then all that the two
    share is common, and how alike they are depends on their common parts and
    their sizes alone. So of all texts with the same common part the smallest
    stands for the others: whatever is alike to one of them is alike to it. It is
    paired with the others, and with texts that have another common part. However
    many unlike texts hold a passage, they are not paired with each other.
    ``rarest`` are the texts' rarest shingles, if they are known already.
    """
    rarest = rare_shingles(bags, least) if rarest is None else rarest
    tokens = written(rarest.join(classes, "node"), "tokens")
    common = tokens.where("common")
    rare = tokens.where("not common")
    smallest = common.groupBy("part").agg(F.min(F.struct("size", "node", "class")).alias("of_part"))
    common = written(common.join(smallest, "part").withColumn("smallest", F.col("node") == F.col("of_part.node")), "common")
    alike = _can_be_alike(F.col("held"), F.col("size") + F.col("of_part.size"), least)
    same = common.where(alike & F.expr("not smallest and class != of_part.class")).select(F.least("node", "of_part.node").alias("a"), F.greatest("node", "of_part.node").alias("b"))
    rare = _between_classes(rare, [("true", "true")], least)
    other = _between_classes(common.drop("of_part"), [("true", "smallest"), ("smallest", "not smallest")], least)
    return rare.unionByName(same).unionByName(other).distinct()


def joined_classes(classes: DataFrame, links: DataFrame) -> DataFrame:
    """``classes`` (node, class) after joining those that ``links`` (a, b) connect; a class keeps its smallest node as its name."""
    ends = [classes.select(F.col("node").alias(end), F.col("class").alias(f"{end}_class")) for end in ("a", "b")]
    between = links.join(ends[0], "a").join(ends[1], "b")
    known = connected_components(between, "a_class", "b_class").select(F.col("node").alias("class"), "component")
    return classes.join(known, "class", "left").select("node", F.coalesce("component", "class").alias("class"))


def similar_texts(nodes: DataFrame, passes: int = PASSES) -> DataFrame:
    """``node`` and ``class`` (its smallest node) of all texts in ``nodes`` (node, bands, shingles) with a near copy."""
    bands = nodes.select("node", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band")
    bands = written(bands.join(shared, "band"), "bands")
    bags = written(nodes.select("node", "shingles").join(bands.select("node").distinct(), "node"), "bags")
    classes, tried = bands.select("node", F.col("node").alias("class")).distinct(), None
    for turn in range(passes):
        pairs = written(_candidates(bands.join(classes, "node"), turn), "candidates")
        if turn == 0:
            best = Window.partitionBy("a").orderBy(F.desc("count"), "b")
            pairs = pairs.withColumn("rank", F.row_number().over(best)).where("rank = 1")
        pairs = pairs.select("a", "b")
        if tried is not None:
            pairs = pairs.join(tried, ["a", "b"], "left_anti")
        pairs = written(pairs, "pairs")
        if turn and pairs.isEmpty():
            break
        tried = pairs if tried is None else tried.unionByName(pairs)
        classes = written(joined_classes(classes, written(verified(pairs, bags), "found")), "classes")
    mixed_bands = bands.join(classes, "node").groupBy("band").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
    rest = written(bags.join(bands.join(mixed_bands, "band").select("node").distinct(), "node", "left_semi"), "mixed")
    rarest = written(rare_shingles(rest, SIMILARITY), "rarest")
    found = written(verified(written(with_plainest(rarest, classes), "pairs"), bags), "found")
    classes = written(joined_classes(classes, found), "classes")
    found = written(verified(written(untested_pairs(rest, classes, rarest=rarest), "pairs"), bags), "found")
    return joined_classes(classes, found)


def near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Class of near copies of every row: doc_id, class_id, class_size and kept.

    ``class_id`` is the smallest doc_id of the class, and one row of each class,
    with that id, is kept. Words are compared as written. Texts with the same
    words are copies; null, empty and blank texts are copies of each other. A
    text of fewer than five words is one shingle. A null id comes after all
    others. An empty table gives an empty result.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    signed = written(map_batches(rows, _sign, SIGNED), "signed")
    texts = written(signed.groupBy("copy1", "copy2").agg(F.min("row").alias("node")), "texts")
    members = written(signed.select("row", "doc_id", "copy1", "copy2").join(texts, ["copy1", "copy2"]).select("row", "doc_id", "node"), "members")
    nodes = signed.join(texts.select("node"), F.col("row") == F.col("node")).select("node", "bands", "shingles")
    classes = similar_texts(nodes)
    placed = written(
        members.join(classes, "node", "left").select("row", "doc_id", F.coalesce("class", "node").alias("class")), "placed"
    )
    smallest = placed.groupBy("class").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    first = placed.join(smallest, "class").where("doc_id <=> class_id").groupBy("class").agg(F.min("row").alias("kept_row"))
    found = written(smallest.join(first, "class"), "copies")
    return placed.join(found, "class").select(
        "doc_id", "class_id", "class_size", (F.col("row") == F.col("kept_row")).alias("kept")
    )


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes of all documents."""
    return near_copies(corpus_table(spark, folder, "documents"))
