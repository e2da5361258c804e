"""The best documents for each query item, by term-partitioned search in a pipeline.

The documents are indexed in blocks: for each term of the items, where it occurs
in a block, how often, and how long those documents are. Terms belong to owners,
the rarest terms to the first. A bundle of items visits the owners one after
another for every block. It carries the scores that documents have so far, each
owner adds what its terms contribute, and the last one selects.

A document is put down on the way only if all terms still to come, at their
most, could not lift it over ten others of its block. So the ranking is exact,
and a bundle carries few documents past the owners of the rare terms.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evalspark.llm.common import corpus_table, map_batches, ship_package, written
from evalspark.llm.words import as_texts, bounds, slices, word_hashes

RESULTS = 10
OWNERS = (4000, 1500, 0)
"""Least weight of the terms of each owner: terms in up to 2 %, up to 22 % and more of the documents."""

BUNDLE_ITEMS = 1000
FILTERED_TERMS = 2_000_000
BLOCK_BYTES = 12_000_000
MOST_PER_WEIGHT = 1_000_000
NO_ID = (1 << 63) - 1

APART = [*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]
"""ASCII characters that are no part of a term: all but letters and digits."""

INDEX = "block long, term long, places array<int>, counts array<int>, sizes array<int>, doc_ids array<long>"
BUNDLE = "bundle long, block long, item_id {item}, terms array<long>, weights array<long>, places array<int>, scores array<long>"


def item_terms(items: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Distinct rows ``(item_id, term)``; a term is its 64-bit hash."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, counts, _ = word_hashes(as_texts(batch.column(1)), True, APART)
            owner = pa.array(np.repeat(np.arange(len(counts)), counts))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(owner), pa.array(terms.view(np.int64))], ["item_id", "term"])

    rows = items.select(F.col(id_column).alias("item_id"), F.col(text_column).cast("string").alias("text"))
    return map_batches(rows, hashed, f"item_id {rows.schema['item_id'].dataType.simpleString()}, term long").distinct()


def block_index(docs: DataFrame, terms: np.ndarray | None) -> DataFrame:
    """Index of ``docs`` (doc_id, text) for ``terms``, or for all terms.

    One row per block and term, and one per block, with a null term, that lists
    the block's documents and their numbers of terms.
    """
    terms = None if terms is None else np.sort(terms)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            texts = as_texts(batch.column(1))
            for begin, end in slices(texts, BLOCK_BYTES):
                words, sizes, _ = word_hashes(texts[begin:end], True, APART)
                words, place = words.view(np.int64), np.repeat(np.arange(end - begin), sizes)
                if terms is not None:
                    wanted = terms[np.minimum(np.searchsorted(terms, words), len(terms) - 1)] == words if len(terms) else np.zeros(len(words), bool)
                    words, place = words[wanted], place[wanted]
                held, which = np.unique(words, return_inverse=True)
                both, counts = np.unique(which * (end - begin) + place, return_counts=True)
                place, first = both % (end - begin), bounds(np.bincount(both // (end - begin), minlength=len(held)))
                lists = pa.array(np.append(first, first[-1]).astype(np.int32))
                last = pa.array(np.append(np.zeros(len(held) + 1, np.int32), end - begin).astype(np.int32))
                sizes = sizes.astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(held) + 1, block)),
                        pa.array(np.append(held, 0), mask=np.arange(len(held) + 1) == len(held)),
                        pa.ListArray.from_arrays(lists, pa.array(place.astype(np.int32))),
                        pa.ListArray.from_arrays(lists, pa.array(counts.astype(np.int32))),
                        pa.ListArray.from_arrays(pa.array(np.append(first, first[-1] + end - begin).astype(np.int32)), pa.array(np.concatenate([sizes[place], sizes]))),
                        pa.ListArray.from_arrays(last, batch.column(0)[begin:end]),
                    ],
                    ["block", "term", "places", "counts", "sizes", "doc_ids"],
                )
                block += 1

    return map_batches(docs, index, INDEX)


def _numbers(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Elements of a list column one after another, and the offsets of the rows."""
    lists = column.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False), bounds(lists.value_lengths().to_numpy(zero_copy_only=False))


def owner_stage(least: int, documents: int, words: int, results: int, last: bool) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """What the owner of the terms of weight ``least`` or more does with one bundle and one block.

    ``documents`` and ``words`` are those of the whole corpus. The last owner
    returns the best documents of the block instead of the bundle.
    """

    def add(bundle: pa.Table, postings: pa.Table) -> pa.Table:
        listed = postings.filter(postings["term"].is_valid())
        places, first = _numbers(listed["places"])
        count, size = _numbers(listed["counts"])[0].astype(np.int64), _numbers(listed["sizes"])[0].astype(np.int64)
        norm = 100 - 90 + 90 * size * documents // max(words, 1)
        part = 1_000_000_000 * count // (1000 * count + 8 * norm)
        at = {t: slice(a, b) for t, a, b in zip(listed["term"].to_pylist(), first[:-1], first[1:])}
        (terms, of_item), (weights, _) = _numbers(bundle["terms"]), _numbers(bundle["weights"])
        (carried, of_carried), (scores, _) = _numbers(bundle["places"]), _numbers(bundle["scores"])
        total = np.zeros(1 + max(places.max(initial=-1), carried.max(initial=-1)), np.int64)
        kept_places, kept_scores = [], []
        for a, b, c, d in zip(of_item[:-1], of_item[1:], of_carried[:-1], of_carried[1:]):
            total[:] = 0
            total[carried[c:d]] = scores[c:d]
            mine = weights[a:b] >= least
            for term, weight in zip(terms[a:b][mine].tolist(), weights[a:b][mine].tolist()):
                if term in at:
                    total[places[at[term]]] += weight * part[at[term]]
            kept = np.flatnonzero(total)
            if len(kept) > results:
                to_come = MOST_PER_WEIGHT * int(weights[a:b][~mine].sum())
                bar = np.partition(total[kept], len(kept) - results)[len(kept) - results]
                kept = kept[total[kept] + to_come >= bar]
            kept_places.append(kept)
            kept_scores.append(total[kept])
        sizes = np.array([len(k) for k in kept_places], np.int64)
        place, score = np.concatenate([carried[:0], *kept_places]), np.concatenate([scores[:0], *kept_scores])
        if not last:
            rest = weights < least
            of_rest = bounds(rest)[of_item].astype(np.int32)
            lists = [(of_rest, terms[rest]), (of_rest, weights[rest]), (bounds(sizes), place.astype(np.int32)), (bounds(sizes), score)]
            arrays = [pa.ListArray.from_arrays(pa.array(o.astype(np.int32)), pa.array(v)) for o, v in lists]
            return pa.table([*bundle.columns[:3], *arrays], names=bundle.column_names)
        row = np.repeat(np.arange(len(sizes)), sizes)
        doc_id = _numbers(postings.filter(postings["term"].is_null())["doc_ids"])[0][place]
        order = np.lexsort((doc_id, -score, row))
        order = order[np.arange(len(order)) - np.repeat(np.cumsum(sizes) - sizes, sizes) < results]
        return pa.table([bundle["item_id"].take(pa.array(row[order])), doc_id[order], score[order]], names=["item_id", "doc_id", "score"])

    return add


def rank_documents(
    items: DataFrame,
    docs: DataFrame,
    results: int = RESULTS,
    item_column: str = "item_id",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """The ``results`` best documents for each item: item_id, rank, doc_id and score.

    Terms are runs of ASCII letters and digits and of all characters beyond
    ASCII; only A to Z are lower-cased. Both tables have a column
    ``text_column``, where null counts as empty. Rows that share an item id are
    one item with the terms of all; documents that share an id are ranked one by
    one, and those without an id come last among equals. An item without terms,
    or without a document that holds one, has no rows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    wanted = written(item_terms(items, item_column, text_column), "item-terms")
    distinct = wanted.select("term").distinct()
    known = distinct.toArrow()["term"].to_numpy() if distinct.count() <= FILTERED_TERMS else None
    texts = docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    index = written(block_index(texts, known), "index")

    blocks = index.where("term is null")
    documents, words = blocks.agg(
        F.coalesce(F.sum(F.size(F.filter("sizes", lambda n: n > 0))), F.lit(0)),
        F.coalesce(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, n: a + n)), F.lit(0)),
    ).first()
    holding = index.where("term is not null").groupBy("term").agg(F.sum(F.size("places")).alias("df"))
    weight = F.floor(1000 * F.log((2.0 * documents + 2) / (2 * F.col("df") + 1)))
    bundles = max(1, -(-wanted.select("item_id").distinct().count() // BUNDLE_ITEMS))
    weighted = written(
        wanted.join(holding, "term").select("item_id", "term", weight.alias("weight"), F.pmod(F.xxhash64("item_id"), F.lit(bundles)).alias("bundle")),
        "weights",
    )
    gathered = weighted.groupBy("bundle", "item_id").agg(F.sort_array(F.collect_list(F.struct("term", "weight"))).alias("held"))
    empty = [F.array().cast("array<int>").alias("places"), F.array().cast("array<long>").alias("scores")]
    visits = blocks.withColumn("bundle", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(bundles - 1).cast("long"))))
    state = visits.join(gathered, "bundle").select(
        "bundle", "block", "item_id", F.col("held.term").alias("terms"), F.col("held.weight").alias("weights"), *empty
    )
    item_type = wanted.schema["item_id"].dataType.simpleString()
    owned = weighted.select("bundle", "term", "weight").distinct()

    def visit(state: DataFrame, k: int) -> DataFrame:
        last = k == len(OWNERS) - 1
        of_owner = owned.where((F.col("weight") >= OWNERS[k]) & (F.col("weight") < (OWNERS[k - 1] if k else NO_ID)))
        postings = index.join(of_owner.select("bundle", "term"), "term").select("bundle", *index.columns)
        if last:
            postings = postings.unionByName(visits)
        schema = f"item_id {item_type}, doc_id long, score long" if last else BUNDLE.format(item=item_type)
        add = owner_stage(OWNERS[k], documents, words, results, last)
        postings = postings.toDF("bundle", *index.columns)  # columns of its own, not those of the state
        return state.groupBy("bundle", "block").cogroup(postings.groupBy("bundle", "block")).applyInArrow(add, schema)

    best = reduce(visit, range(len(OWNERS)), state)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (
        best.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= results)
        .select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")
    )


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return rank_documents(corpus_table(spark, folder, "benchmark"), corpus_table(spark, folder, "documents"))
