"""Run one job over a folder of tables from the command line.

    python -m evalspark model_summary /data/tables --show 20
    python -m evalspark validate_report /data/tables --out /data/out/verdicts

Without ``--out`` the result is shown; with it the result is written as
Parquet (replacing an earlier result at that path).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from evalspark.config import build_session


def job_table() -> dict:
    from evalspark.plans import evaluation, inference, reports, uploads
    from evalspark.streaming import classify_stream, ingest, sse_assembly, windows

    jobs = {}
    for module in (evaluation, inference, reports, uploads):
        for name in dir(module):
            fn = getattr(module, name)
            if _is_job(fn, module.__name__) and not name.startswith("_"):
                jobs[name] = fn
    jobs["assemble_stream_incremental"] = sse_assembly.assemble_stream_incremental
    jobs["eval_scores_ingest_stream"] = ingest.eval_scores_ingest_stream
    jobs["windowed_scores_stream"] = windows.windowed_scores_stream
    jobs["classify_replies_stream"] = classify_stream.classify_replies_stream
    return jobs


def _is_job(fn, module_name: str) -> bool:
    """A job is a function of the module taking ``(spark, folder, ...)``."""
    if not inspect.isfunction(fn) or fn.__module__ != module_name:
        return False
    params = list(inspect.signature(fn).parameters)
    return params[:2] == ["spark", "folder"]


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m evalspark", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, for example model_summary or validate_report")
    parser.add_argument("folder", help="folder holding the tables as <name>.parquet")
    parser.add_argument("--out", help="write the result as Parquet to this path")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--master", help="Spark master, for example local[8]")
    args = parser.parse_args(argv)
    jobs = job_table()
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; known: {', '.join(sorted(jobs))}")
    from pyspark.sql import SparkSession

    owned = SparkSession.getActiveSession() is None
    spark = build_session(f"evalspark-{args.job}", master=args.master)
    result = jobs[args.job](spark, args.folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    if owned:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
