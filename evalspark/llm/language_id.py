"""Language identification: the family first, then the language within it.

Linear support vector machines over hashed byte n-grams decide both steps. One
per family separates it from all others; one per pair separates two languages
of a family, and the language that wins most pairs is taken. Each machine is
trained in a task of its own from a bounded sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evalspark.llm.common import corpus_table, ship_package
from evalspark.llm.words import as_texts, row_ranges, slices

UNDETERMINED = "und"
SLOTS = (1 << 14) + 1
SAMPLE_PER_LANGUAGE = 800

# ISO 639-1 codes of languages that are close enough to be confused; any other code is a family of its own.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "is", "nb", "nl", "no", "sv"],
    "romance": ["ca", "es", "fr", "gl", "it", "pt", "ro"],
    "slavic": ["be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
    "baltic": ["lt", "lv"],
    "finnic": ["et", "fi"],
    "indic": ["bn", "gu", "hi", "mr", "ne", "pa", "ur"],
    "turkic": ["az", "kk", "tr", "uz"],
    "semitic": ["ar", "he", "mt"],
}


def family_of(language: str) -> str:
    return next((name for name, members in FAMILIES.items() if language in members), language)


def gram_slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed slots of the 2-, 3- and 4-byte sequences of lower-cased texts, one row each, and each text's first column.

    ASCII characters other than letters count as spaces. Slot 0 stands for no
    sequence and is used where one would reach into the next text.
    """
    lower = pc.utf8_lower(texts)
    padded = pc.binary_join_element_wise(pa.scalar(" ", lower.type), lower, pa.scalar("    ", lower.type), pa.scalar("", lower.type))
    sizes = pc.binary_length(padded).to_numpy(zero_copy_only=False).astype(np.int64)
    starts = np.cumsum(sizes) - sizes
    begin = int(np.frombuffer(padded.buffers()[1], np.int64)[padded.offset]) if len(padded) else 0
    raw = np.frombuffer(padded.buffers()[2], np.uint8)[begin : begin + int(sizes.sum())]
    letters = np.arange(256, dtype=np.uint32)
    letters[:128][~np.isin(np.arange(128), np.arange(ord("a"), ord("z") + 1))] = 32
    codes = np.concatenate([letters[raw], np.full(3, 32, np.uint32)])
    n = len(raw)
    value, out = codes[:n].copy(), np.empty((3, n), np.int64)
    for k in range(1, 4):
        value *= np.uint32(0x01000193)
        value += codes[k : n + k]
        mixed = (value ^ (value >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
        mixed >>= np.uint32(18)
        np.add(mixed, 1, out=out[k - 1], casting="unsafe")
    for k in range(1, 4):
        out[:, starts + sizes - k] = 0
    return out, starts


def gram_counts(texts: pa.Array) -> Iterator[np.ndarray]:
    """How often each slot occurs in each text; a few texts at a time are hashed together."""
    for begin, end in slices(texts, 400_000):
        slots, starts = gram_slots(texts[begin:end])
        for a, b in zip(starts, np.append(starts[1:], slots.shape[1])):
            counts = np.bincount(slots[:, a:b].ravel(), minlength=SLOTS)
            counts[0] = 0
            yield counts


def train_machine(texts: pa.Array, positive: np.ndarray, rounds: int = 150, loss_weight: float = 20.0) -> np.ndarray:
    """Weights of a linear support vector machine (squared hinge loss) over relative n-gram frequencies.

    The classes weigh the same however many texts each has. The frequencies are
    worked through in parts, as temporary copies of all would take more memory
    than they do.
    """
    used, shares = [], []
    for counts in gram_counts(texts):
        used.append(np.flatnonzero(counts).astype(np.int32))
        shares.append((counts[used[-1]] / counts.sum()).astype(np.float32))
    sizes = np.array([len(x) for x in used], np.int64)
    slot = np.concatenate(used)
    del used
    spread = np.sqrt(np.bincount(slot, minlength=SLOTS) / len(texts)) + 0.05
    value, norm, ends = np.concatenate(shares, dtype=np.float64), np.zeros(len(texts)), np.cumsum(sizes)
    del shares
    parts = [(slice(a, b), slice(ends[a] - sizes[a], ends[b - 1])) for a, b in row_ranges(ends, 200_000)]
    for some, at in parts:
        value[at] /= spread[slot[at]]
        row = np.repeat(np.arange(len(sizes[some])), sizes[some])
        norm[some] = np.sqrt(np.bincount(row, value[at] ** 2, len(sizes[some])))
        value[at] /= norm[some][row]
    sign = np.where(positive, 1.0, -1.0)
    share = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1))
    weights, ahead, bias, bias_ahead = np.zeros(SLOTS), np.zeros(SLOTS), 0.0, 0.0
    step = 1 / (1 + 4 * loss_weight)
    for k in range(rounds):
        pull, pulled = np.zeros(len(texts)), np.zeros(SLOTS)
        for some, at in parts:
            row = np.repeat(np.arange(len(sizes[some])), sizes[some])
            margin = np.bincount(row, value[at] * ahead[slot[at]], len(sizes[some])) + bias_ahead
            short = np.maximum(0, 1 - sign[some] * margin)
            pull[some] = 2 * loss_weight * share[some] * sign[some] * short
            np.add.at(pulled, slot[at], value[at] * pull[some][row])
        new = ahead - step * (ahead - pulled)
        new_bias = bias_ahead + step * pull.sum()
        momentum = k / (k + 3)
        ahead, bias_ahead = new + momentum * (new - weights), new_bias + momentum * (new_bias - bias)
        weights, bias = new, new_bias
    weights = weights / spread / max(float(np.median(norm)), 1e-12) + bias
    weights[0] = 0
    return weights.astype(np.float32)


@dataclass
class LanguageModel:
    """Trained machines; ``languages`` are the labels it can give."""

    languages: list[str]
    machines: dict[tuple[str, str], np.ndarray] = field(default_factory=dict)

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and confidence (0 to 1) of each text."""
        names = list(self.machines)
        table = np.stack([self.machines[n] for n in names], axis=1) if names else np.zeros((SLOTS, 0), np.float32)
        margins = np.zeros((len(texts), len(names)))
        for k, counts in enumerate(gram_counts(texts)):
            margins[k] = (counts / counts.sum()).astype(np.float32) @ table
        language, score = self._decide({n: margins[:, k] for k, n in enumerate(names)}, len(texts))
        lettered = pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)
        return [x if ok else UNDETERMINED for x, ok in zip(language, lettered)], np.where(lettered, score, 0.0)

    def _decide(self, margins: dict[tuple[str, str], np.ndarray], n: int) -> tuple[np.ndarray, np.ndarray]:
        if not self.languages:
            return np.full(n, UNDETERMINED, object), np.zeros(n)
        families = sorted({family_of(x) for x in self.languages})
        language, score = np.full(n, self.languages[0], object), np.ones(n)
        sure = lambda margin: 1 / (1 + np.exp(-np.clip(3 * margin, -30, 30)))
        if len(families) > 1:
            by_family = np.stack([margins[f, ""] for f in families], axis=1)
            chosen, score = by_family.argmax(axis=1), sure(by_family.max(axis=1))
        else:
            chosen = np.zeros(n, np.int64)
        for k, family in enumerate(families):
            members = [x for x in self.languages if family_of(x) == family]
            wins, lead = np.zeros((n, len(members))), np.zeros((n, len(members)))
            for a, b in combinations(range(len(members)), 2):
                margin = margins[members[a], members[b]]
                wins[:, a] += margin >= 0
                wins[:, b] += margin < 0
                lead[:, a] += margin
                lead[:, b] -= margin
            best = (wins + 0.4 * np.tanh(lead)).argmax(axis=1)
            here = chosen == k
            language[here] = np.array(members, object)[best[here]]
            if len(members) > 1:
                score = np.where(here, score * sure(lead[np.arange(n), best] / (len(members) - 1)), score)
        return language, score


def train_languages(
    labelled: DataFrame,
    per_language: int = SAMPLE_PER_LANGUAGE,
    text_column: str = "text",
    lang_column: str = "lang",
    id_column: str = "doc_id",
) -> LanguageModel:
    """Learn from the rows of ``labelled`` that have a language and a letter in their text.

    About ``per_language`` texts of each language are used, chosen by a hash of
    their id; a language with fewer gives all it has. A table without such rows
    gives a model that answers ``und``.
    """
    ship_package(labelled.sparkSession)
    rows = labelled.select(
        F.col(text_column).cast("string").alias("text"),
        F.col(lang_column).cast("string").alias("lang"),
        F.pmod(F.xxhash64(F.col(id_column), F.lit("language")), F.lit(1_000_000)).alias("draw"),
    ).where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    families = sorted({family_of(x) for x in languages})
    uses: dict[str, list[str]] = {x: [] for x in languages}
    if len(families) > 1:
        for x in languages:
            uses[x] += [f"{f}\t\t{int(family_of(x) == f)}" for f in families]
    for a, b in combinations(languages, 2):
        if family_of(a) == family_of(b):
            uses[a].append(f"{a}\t{b}\t1")
            uses[b].append(f"{a}\t{b}\t0")
    if not any(uses.values()):
        return LanguageModel(languages)

    drawn = F.lit(False)
    use = F.array().cast("array<string>")
    for x in languages:
        share = min(1_000_000, 1_000_000 * per_language // sizes[x] + 1)
        drawn = drawn | ((F.col("lang") == x) & (F.col("draw") < share))
        use = F.when(F.col("lang") == x, F.array(*map(F.lit, uses[x]))).otherwise(use)

    def fit(sample: pa.Table) -> pa.Table:
        positive = sample["positive"].to_numpy().astype(bool)
        weights = train_machine(as_texts(sample["text"].combine_chunks()), positive)
        return pa.table({"first": sample["first"][:1], "second": sample["second"][:1], "weights": [weights]})

    part = F.split("use", "\t")
    sample = rows.where(drawn).select("text", F.explode(use).alias("use"))
    trained = (
        sample.select("text", part[0].alias("first"), part[1].alias("second"), (part[2] == "1").cast("int").alias("positive"))
        .groupBy("first", "second")
        .applyInArrow(fit, "first string, second string, weights array<float>")
    )
    return LanguageModel(languages, {(r["first"], r["second"]): np.array(r["weights"], np.float32) for r in trained.collect()})


def language(text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang`` and ``score`` for each text.

    A text that is null or has no letter is ``und`` with score 0. Each text is
    judged once, even where a filter and the result both use the struct.
    """

    @F.arrow_udf("lang string, score double")
    def predict(column: pa.Array) -> pa.Array:
        found, scores = model.predict(as_texts(column))
        return pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(scores)], ["lang", "score"])

    # Spark evaluates a deterministic function again for every filter it pushes below the result.
    return predict.asNondeterministic()(text.cast("string"))


def held_out(id_column: str = "doc_id") -> Column:
    """True for the quarter of the ids that no model learns from."""
    return F.coalesce(F.pmod(F.crc32(F.col(id_column).cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document: doc_id, held_out, lang_pred and score.

    The model learns from the documents that are not held out.
    """
    docs = corpus_table(spark, folder, "documents")
    model = train_languages(docs.where(~held_out()))
    return docs.select("doc_id", held_out().alias("held_out"), language(F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )
