"""A language model over word classes, and the probability it gives to each text.

A word's probability is that of its class after the class of the word before,
times the word's share of its class. Exchange clustering finds the classes: each
unit is moved to the class where the likelihood of the corpus grows most. The
units are the most frequent words, one by one, and all other words grouped by
their last two bytes, which also places words never seen before. So the table
that clustering works on has a fixed size, while every count in it covers the
whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evalspark.llm.common import corpus_table, map_batches, written
from evalspark.llm.words import as_texts, bounds, slices, word_hashes

FREQUENT = 2000
ENDINGS = 256
CLASSES = 48
SWEEPS = 8
HELD_WORDS = 1_000_000
END = np.uint64(0)
SCORED = (
    "row long, doc_id long, held_out boolean, n_tokens long, found long, log_counts double, context double, others array<long>"
)


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the texts' words with an end after each text, their ending groups, and each text's number of tokens."""
    words, counts, endings = word_hashes(texts, lower_ascii=True)
    ends = np.cumsum(counts)
    return np.insert(np.maximum(words, 1), ends, END), np.insert(endings * 31 % ENDINGS, ends, 0), counts + 1


def find(sorted_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each key in the sorted ones, and whether it is there."""
    if not len(sorted_keys):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return at, sorted_keys[at] == keys


def exchange_classes(pairs: np.ndarray, classes: int = CLASSES, sweeps: int = SWEEPS) -> np.ndarray:
    """Class of each unit, from how often one unit follows another.

    Units start in turn by frequency and then move one at a time, until a sweep
    over all of them moves none.
    """
    pairs = pairs.astype(np.float64)
    total = pairs.sum(axis=1)
    order = np.argsort(-total, kind="stable")
    owner = np.empty(len(pairs), np.int64)
    owner[order] = np.arange(len(pairs)) % classes
    after, before = np.zeros((len(pairs), classes)), np.zeros((len(pairs), classes))
    for c in range(classes):
        after[:, c], before[:, c] = pairs[:, owner == c].sum(axis=1), pairs[owner == c].sum(axis=0)
    joint = np.stack([after[owner == c].sum(axis=0) for c in range(classes)])
    size = np.bincount(owner, total, classes)
    weigh = lambda x: x * np.log(np.maximum(x, 1))
    diagonal = np.arange(classes)
    for _ in range(sweeps):
        moved = 0
        for u in order:
            if not total[u]:
                continue
            old, itself = owner[u], pairs[u, u]
            right, left = after[u].copy(), before[u].copy()
            right[old] -= itself
            left[old] -= itself
            joint[old] -= right
            joint[:, old] -= left
            joint[old, old] -= itself
            size[old] -= total[u]
            here = weigh(joint)
            gain = (weigh(joint + right) - here).sum(axis=1) + (weigh(joint + left[:, None]) - here).sum(axis=0)
            own = joint[diagonal, diagonal]
            gain += weigh(own + right + left + itself) - weigh(own + right) - weigh(own + left) + weigh(own)
            gain -= 2 * (weigh(size + total[u]) - weigh(size))
            new = int(np.argmax(gain))
            joint[new] += right
            joint[:, new] += left
            joint[new, new] += itself
            size[new] += total[u]
            if new != old:
                moved += 1
                owner[u] = new
                after[:, old] -= pairs[:, u]
                after[:, new] += pairs[:, u]
                before[:, old] -= pairs[u]
                before[:, new] += pairs[u]
        if not moved:
            break
    return owner


@dataclass
class ClassModel:
    """Counts and classes learned from a corpus.

    ``frequent`` are the sorted hashes of words that are units of their own;
    ``held`` those of the words whose counts travel with the model; the counts
    of all others are in the vocabulary table.
    """

    frequent: np.ndarray
    held: np.ndarray
    held_counts: np.ndarray
    classes: np.ndarray
    transitions: np.ndarray
    log_sizes: np.ndarray
    tokens: int
    distinct: int

    def units(self, words: np.ndarray, endings: np.ndarray) -> np.ndarray:
        at, known = find(self.frequent, words)
        return np.where(known, at, len(self.frequent) + endings)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = as_texts(batch.column(0))
        for begin, end in slices(texts):
            found = [tokens(texts[a + begin : b + begin]) for a, b in slices(texts[begin:end], 500_000)]
            words, first, counts = np.unique(np.concatenate([x[0] for x in found]), return_index=True, return_counts=True)
            endings = np.concatenate([x[1] for x in found])[first]
            yield pa.RecordBatch.from_arrays(
                [pa.array(words.view(np.int64)), pa.array(endings.astype(np.int32)), pa.array(counts.astype(np.int64))],
                ["word", "ending", "n"],
            )


def _follows(frequent: np.ndarray):
    """Counts, for each task, how often one unit follows another."""
    units = len(frequent) + ENDINGS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(units * units, np.int64)
        (end,), _ = find(frequent, np.array([END], np.uint64))
        for batch in batches:
            texts = as_texts(batch.column(0))
            for begin, stop in slices(texts, 500_000):
                words, endings, _ = tokens(texts[begin:stop])
                at, known = find(frequent, words)
                unit = np.where(known, at, len(frequent) + endings)
                total += np.bincount(np.concatenate([[end], unit[:-1]]) * units + unit, minlength=len(total))
        used = np.flatnonzero(total)
        for k in range(0, len(used), 200_000):
            part = used[k : k + 200_000]
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(total[part])], ["pair", "n"])

    return count


def train_classes(texts: DataFrame) -> tuple[ClassModel, DataFrame]:
    """The model of the column ``text``, and the vocabulary (word, ending, n) of every distinct token."""
    vocabulary = written(
        map_batches(texts, _word_counts, "word long, ending int, n long").groupBy("word", "ending").agg(F.sum("n").alias("n")),
        "vocabulary",
    )
    by_count = sorted((r["n"], r["count"]) for r in vocabulary.groupBy("n").count().collect())
    reach, least = 0, 0
    for n, count in reversed(by_count):
        if reach + count > HELD_WORDS:
            break
        reach, least = reach + count, n
    held = vocabulary.where(F.col("n") >= (least or 1 << 62)).select("word", "n").toArrow()
    words, counts = held["word"].to_numpy().view(np.uint64), held["n"].to_numpy()
    order = np.argsort(words)
    words, counts = words[order], counts[order]
    top = np.lexsort((words, -counts))[:FREQUENT]
    frequent = np.unique(np.append(words[top], END))
    units = len(frequent) + ENDINGS
    follows = map_batches(texts, _follows(frequent), "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pairs = np.zeros(units * units)
    pairs[follows["pair"].to_numpy()] = follows["n"].to_numpy()
    pairs = pairs.reshape(units, units)
    classes = exchange_classes(pairs)

    # Distinct words of each unit: one for a frequent word; for an ending, its other words and one for any not seen.
    distinct = np.ones(units)
    for row in vocabulary.groupBy("ending").count().collect():
        distinct[len(frequent) + row["ending"]] += row["count"]
    endings = vocabulary.where(F.col("word").isin([int(x) for x in frequent.view(np.int64)])).groupBy("ending").count()
    for row in endings.collect():
        distinct[len(frequent) + row["ending"]] -= row["count"]
    joint = np.zeros((CLASSES, CLASSES))
    np.add.at(joint, (classes[:, None], classes[None, :]), pairs)
    size = joint.sum(axis=0)
    share = (size + 1) / (size.sum() + CLASSES)
    transitions = np.log10((joint + share) / (joint.sum(axis=1, keepdims=True) + 1))
    log_sizes = np.log10(np.maximum(1, np.bincount(classes, pairs.sum(axis=0) + distinct, CLASSES)))
    total = int(sum(n * count for n, count in by_count))
    model = ClassModel(frequent, words, counts, classes, transitions, log_sizes, total, int(sum(c for _, c in by_count)))
    return model, vocabulary.where(F.col("n") < (least or 1 << 62))


def score_texts(docs: DataFrame, model: ClassModel, others: DataFrame) -> DataFrame:
    """Log10 probabilities of every text: doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score.

    ``docs`` has doc_id, held_out and text; a null text is empty, which is one
    end token. ``base_score`` is that of single words with one added to each
    count. Words whose counts the model does not hold are looked up in
    ``others`` by a join.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        (end,), _ = find(model.frequent, np.array([END], np.uint64))
        for batch in batches:
            texts = as_texts(batch.column(2))
            for begin, stop in slices(texts, 500_000):
                words, endings, counts = tokens(texts[begin:stop])
                n, owner = stop - begin, np.repeat(np.arange(stop - begin), counts)
                group = model.classes[model.units(words, endings)]
                before = np.concatenate([model.classes[[end]], group[:-1]])
                at, held = find(model.held, words)
                logs = np.log10(model.held_counts[at[held]] + 1.0) if held.any() else np.zeros(0)
                rest = np.bincount(owner[~held], minlength=n)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row + np.arange(n)),
                        batch.column(0)[begin:stop],
                        batch.column(1)[begin:stop],
                        pa.array(counts),
                        pa.array(np.bincount(owner[held], minlength=n)),
                        pa.array(np.bincount(owner[held], logs, n).astype(np.float64)),
                        pa.array(np.bincount(owner, model.transitions[before, group] - model.log_sizes[group], n)),
                        pa.ListArray.from_arrays(bounds(rest).astype(np.int32), words[~held].view(np.int64)),
                    ],
                    ["row", "doc_id", "held_out", "n_tokens", "found", "log_counts", "context", "others"],
                )
                row += n

    rows = docs.select(F.col("doc_id").cast("long"), "held_out", F.col("text").cast("string"))
    scored = written(map_batches(rows, score, SCORED), "scored")
    looked_up = (
        scored.select("row", F.explode("others").alias("word"))
        .join(others.select("word", "n"), "word")
        .groupBy("row")
        .agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1.0)).alias("more_logs"))
    )
    logs = F.col("log_counts") + F.coalesce("more_logs", F.lit(0.0))
    return scored.drop("others").join(looked_up, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("found") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * float(np.log10(model.tokens + model.distinct + 1))).alias("base_score"),
        (logs + F.col("context")).alias("score"),
    )


def held_out(id_column: str = "doc_id") -> Column:
    """True for the seventh of the ids that the model does not learn from."""
    return F.coalesce(F.pmod(F.crc32(F.col(id_column).cast("string").cast("binary")), F.lit(7)) == 2, F.lit(False))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with the model of those that are not held out."""
    docs = corpus_table(spark, folder, "documents").withColumn("held_out", held_out())
    model, others = train_classes(docs.where("not held_out").select(F.col("text").cast("string").alias("text")))
    return score_texts(docs, model, others)
