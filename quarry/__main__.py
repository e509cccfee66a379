"""Run one job from the command line.

    python -m quarry corpus.top_words /data/tables
    python -m quarry links.pagerank /data/tables --out hdfs:///shared/runs/pagerank --show 0
    python -m quarry --list

The job's result is written as Parquet to ``--result`` when given, and its
first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

AREAS = ("accidents", "corpus", "feeds", "links", "movies", "tweets")


def _jobs():
    import importlib

    found = {}
    for area in AREAS:
        module = importlib.import_module(f"quarry.plans.{area}")
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                found[f"{area}.{name}"] = fn
    return found


def main(argv=None) -> int:
    ap = argparse.ArgumentParser(prog="python -m quarry", description="Run a quarry job over a folder of tables.")
    ap.add_argument("job", nargs="?", help="area.job, for example corpus.top_words")
    ap.add_argument("folder", nargs="?", help="folder holding <table>.parquet files")
    ap.add_argument("--out", help="output folder for jobs that publish files")
    ap.add_argument("--result", help="write the result DataFrame here as Parquet")
    ap.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    ap.add_argument("--master", default=None, help="Spark master when no session exists (default local[*])")
    ap.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = ap.parse_args(argv)

    jobs = _jobs()
    if args.list or not args.job:
        for name, fn in sorted(jobs.items()):
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:45s} {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs or not args.folder:
        ap.error(f"unknown job or missing folder: {args.job}")

    from quarry.session import build_session

    spark = build_session(args.master or "local[*]")
    fn = jobs[args.job]
    kwargs = {"out": args.out} if args.out and "out" in inspect.signature(fn).parameters else {}
    result = fn(spark, args.folder, **kwargs)
    if args.result:
        result.write.mode("overwrite").parquet(args.result)
    if args.show:
        result.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
