"""Plain-Python versions of the reply rules, written independently of the
Spark jobs, used as brute-force references in tests."""

from __future__ import annotations

import csv
import io
import json
import re

BAD = (False, None, 0)


def valid_json(text: str) -> list:
    """The value of a JSON text, or nothing."""
    try:
        return [json.loads(text)]
    except ValueError:
        return []


def fold_sse(lines: list[str]):
    """Cut at the end marker, parse what is left, then read the answer and the tokens off the list."""
    payloads = [line[6:] for line in lines if line.startswith("data: ")]
    marks = [p.strip() == "[DONE]" for p in payloads]
    chunks = [c for p in payloads[: marks.index(True) if any(marks) else None] for c in valid_json(p)]
    if not all(isinstance(c, dict) for c in chunks):
        return BAD
    if any(c.get("choices") and not isinstance(c["choices"], list) for c in chunks):
        return BAD
    firsts = [c["choices"][0] for c in chunks if c.get("choices")]
    if not all(isinstance(x, dict) and isinstance(x.get("delta", {}), dict) for x in firsts):
        return BAD
    contents = [x.get("delta", {}).get("content") for x in firsts]
    if any(c and not isinstance(c, str) for c in contents):
        return BAD
    usage = chunks[-1].get("usage", {}) if chunks else {}
    if not isinstance(usage, dict):
        return BAD
    return (True, "".join(c for c in contents if c), usage.get("total_tokens", 0))


def fold_body(body: str | None):
    return fold_sse(re.split(r"\r\n|\r|\n", body or ""))


def parse_completion(body: str | None):
    try:
        data = json.loads(body)
    except (TypeError, ValueError):
        return BAD
    if not isinstance(data, dict):
        return BAD
    choices = data.get("choices")
    if not (isinstance(choices, list) and choices and isinstance(choices[0], dict)):
        return BAD
    message = choices[0].get("message")
    if not isinstance(message, dict) or "content" not in message:
        return BAD
    answer = message["content"]
    if "usage" not in data:
        return (True, answer, 0)
    usage = data["usage"]
    if not isinstance(usage, dict):
        return BAD
    return (True, answer, usage.get("total_tokens", 0))


def classify(stream, http_status, body, failure):
    """(status, http_status, answer or None when the detail is open, tokens)."""
    if failure is not None:
        if failure.startswith("ReadTimeout"):
            return ("error", None, "请求超时（30秒）", 0)
        if failure.startswith("ConnectionError"):
            return ("error", None, "网络连接错误", 0)
        return ("error", None, None, 0)
    if http_status is None:
        return ("error", None, None, 0)
    if http_status != 200:
        return ("error", http_status, f"API返回非200状态码: {http_status}", 0)
    ok, answer, tokens = fold_body(body) if stream else parse_completion(body)
    if not ok:
        return ("error", None, None, 0)
    return ("success", 200, answer, tokens)


def parse_upload_file(lines: list[tuple[int, str]]):
    """(good rows, bad line numbers) of one uploaded file given (line_no, line)."""
    lines = sorted(lines)
    good, bad = [], []
    header = None
    for line_no, line in lines:
        text = line[:-1] if line.endswith("\r") else line
        if line_no == 1:
            header = (text[1:] if text.startswith("\ufeff") else text).split(",")
            continue
        if text == "":
            continue
        fields = next(csv.reader(io.StringIO(text), quotechar='"', doublequote=True))
        fields = [f if f != "" else None for f in fields]
        row = dict(zip(header, fields)) if header and len(fields) == len(header) else None
        ok = row is not None and len(fields) == 5 and sorted(header) == sorted(
            ["model", "category", "score", "passed", "tokens"]
        )
        if ok:
            for k in ("score", "tokens"):
                if row[k] is not None and not re.fullmatch(r"[+-]?[0-9]+", row[k]):
                    ok = False
            if row["passed"] is not None and row["passed"].lower() not in ("true", "false"):
                ok = False
        if not ok:
            bad.append(line_no)
            continue
        good.append(
            (
                line_no,
                row["model"],
                row["category"],
                None if row["score"] is None else int(row["score"]),
                None if row["passed"] is None else row["passed"].lower() == "true",
                None if row["tokens"] is None else int(row["tokens"]),
            )
        )
    return good, bad
