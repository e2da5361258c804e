"""Cleaned items, adjusted scores, token forecasts and stream stalls, against plain versions."""

import unicodedata
from collections import defaultdict

import numpy as np
import pytest

from evalspark.plans import adjusted_scores, cleaning
from evalspark.plans import inference as I

from . import brute
from .test_runs_and_answers import folder, outcomes, table

__all__ = ["folder"]


def test_cleaned_items_and_those_to_review(spark, folder, tmp_path):
    plain = lambda n: unicodedata.normalize("NFKC", n).lower().replace("_", "-").strip()
    listed = {m for (m,) in table(folder, "model_meta", "model")}
    english = {"factual": "事实", "reasoning": "推理", "safety": "安全", "code": "代码", "math": "数学"}

    def model(name):
        if name is None or name in listed:
            return name
        alike = [m for m in listed if plain(m) == plain(name)]
        return alike[0] if len(alike) == 1 else name.strip() if name.strip() in alike else name

    category = lambda c: None if c is None else english.get(c.strip().lower(), c.strip())
    stored = table(folder, "eval_scores", "row_id, model, category, score")
    expected = {(i, model(m), category(c), s) for i, m, c, s in stored}
    found = cleaning.clean_eval_scores(spark, folder, out=str(tmp_path / "out"))
    rows = [(r.row_id, r.model, r.category, r.score) for r in found.collect()]
    assert set(rows) == expected and len(rows) == len(expected)
    review = spark.read.parquet(str(tmp_path / "out" / "review")).collect()
    assert sorted(r.row_id for r in review) == sorted(i for i, m, _, _ in expected if m not in listed)


def test_outer_white_space_of_any_kind(spark):
    texts = ["　 Math\r\n", " a b ", " ", "", None, "安全\n", "code x"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    found = [r[0] for r in rows.select(cleaning.clean_category(rows.t)).collect()]
    assert found == ["数学", "a b", "", "", None, "安全", "code x"]


def fitted(items):
    """Levels of models by least squares over single items, with an unknown per model and per task."""
    near = defaultdict(set)
    for m, t, _ in items:
        near["m", m].add(("t", t))
        near["t", t].add(("m", m))
    found, left = {}, {m for m, _, _ in items}
    while left:
        todo, seen = [("m", min(left))], set()
        while todo:
            node = todo.pop()
            if node not in seen:
                seen.add(node)
                todo += near[node]
        own = [x for x in items if ("m", x[0]) in seen]
        names, tasks = sorted({m for m, _, _ in own}), sorted({t for _, t, _ in own})
        design = np.zeros((len(own) + 1, len(names) + len(tasks)))
        for k, (m, t, _) in enumerate(own):
            design[k, names.index(m)] = design[k, len(names) + tasks.index(t)] = design[-1, len(names) + tasks.index(t)]= 1
        design[-1, len(names):] = [sum(t == x for _, x, _ in own) for t in tasks]
        levels = np.linalg.lstsq(design, np.array([s for *_, s in own] + [0.0]), rcond=None)[0]
        for m, level in zip(names, levels):
            mine = [s for x, _, s in own if x == m]
            found[m] = (names[0], pytest.approx(sum(mine) / len(mine)), pytest.approx(level, abs=1e-6))
        left -= set(names)
    return found


def test_adjusted_scores_of_separate_groups(spark, tmp_path):
    # Made-up items: a, b and c are linked through tasks, d and e only with each other, f with nobody.
    items = [("a", "1", 90), ("a", "2", 50), ("b", "2", 60), ("b", "3", 20), ("b", "3", 30), ("c", "3", 10), ("c", "3", 100)]
    items += [("e", "4", 7), ("d", "4", 70), ("d", "5", 1), ("f", "6", 42), ("f", "7", 0)]
    rows = [(k, m, t, s) for k, (m, t, s) in enumerate(items)] * 2 + [(90, None, "1", 5), (91, "a", None, 5), (92, "g", "1", None)]
    spark.createDataFrame(rows, "row_id long, model string, task string, score long").write.parquet(str(tmp_path / "eval_scores.parquet"))
    found = adjusted_scores.adjusted_model_scores(spark, str(tmp_path)).collect()
    assert {r.model: tuple(r)[1:] for r in found} == fitted(items) and len(found) == 6


def test_adjusted_scores_of_stored_items(spark, folder):
    stored = [x[1:] for x in table(folder, "eval_scores", "row_id, model, task, score") if None not in x]
    found = {r.model: r for r in adjusted_scores.adjusted_model_scores(spark, folder).collect()}
    assert set(found) == {m for m, _, _ in stored}
    # At the least sum of squares, what is left over sums to zero for every model and every task.
    per_task = defaultdict(list)
    for m, t, s in stored:
        per_task[t].append(s - found[m].adjusted_score)
    ease = {t: sum(x) / len(x) for t, x in per_task.items()}
    left, eases = defaultdict(float), defaultdict(float)
    for m, t, s in stored:
        left[m] += s - found[m].adjusted_score - ease[t]
        eases[found[m].group_model] += ease[t]
    assert max(map(abs, left.values())) < 1e-4 and max(map(abs, eases.values())) < 1e-4


def test_tokens_that_waiting_prompts_will_use(spark, folder):
    prompts = {p: (b, m, bool(s)) for p, b, m, s in table(folder, "prompts", "prompt_id, batch_id, model, stream")}
    past = defaultdict(list)
    for p, stream, _, status, _, tokens in outcomes(folder).values():
        if status == "success" and p in prompts and tokens and tokens > 0:
            past[prompts[p][1], bool(stream)].append(tokens)
            past[None].append(tokens)
    sent, expected = {p for (p,) in table(folder, "raw_replies", "prompt_id")}, defaultdict(list)
    for p, (batch, *key) in prompts.items():
        if p not in sent:
            known = past.get(tuple(key)) or past[None]
            expected[batch].append(sum(known) / len(known))
    found = {r.batch_id: (r.n_waiting, r.tokens_expected) for r in I.pending_token_forecast(spark, folder).collect()}
    assert found == {b: (len(x), pytest.approx(sum(x))) for b, x in expected.items()} and found


def test_waits_while_reading_streamed_answers(spark, folder):
    replies, expected = defaultdict(list), {}
    for reply, seq, line, at in table(folder, "sse_lines", "reply_id, seq, line, epoch_us(arrived_at)"):
        replies[reply].append((seq, line, at))
    for reply, lines in replies.items():
        lines.sort()
        ok, answer, _ = brute.fold_sse([line for _, line, _ in lines])
        if ok and answer:
            length, readable = 0, []
            for k in range(len(lines)):
                # A prefix may end in a chunk that is not ok as the last one; its text is the same.
                text = brute.fold_sse([x for _, x, _ in lines[: k + 1]] + ["data: {}"])[1]
                if len(text) > length:
                    length = len(text)
                    readable.append(max(at for _, _, at in lines[: k + 1]))
            waits = [b - a for a, b in zip(readable, readable[1:])]
            expected[reply] = (len(readable), readable[0], (readable[-1] - readable[0]) / 1e6, max(waits, default=0) / 1e6)
    found = I.stream_stalls(spark, folder).selectExpr("reply_id", "text_lines", "unix_micros(first_text_at)", "reading_s", "longest_stall_s")
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == expected and expected
