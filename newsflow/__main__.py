"""Run one job and write its result: ``python -m newsflow JOB DATA_DIR OUTPUT``.

Options: ``--as-of "YYYY-MM-DD HH:MM:SS"`` for reports pinned to an
instant, ``--format`` (parquet, json or csv) and ``--show N`` to print
rows instead of writing. The output folder must not exist yet.
"""

from __future__ import annotations

import argparse
import inspect
from datetime import datetime

from newsflow.plans import analytics, classifier, comments, dashboard, history, ingest
from newsflow.session import builder
from newsflow.streaming import jobs as streaming_jobs

JOB_MODULES = (analytics, dashboard, history, ingest, comments, classifier, streaming_jobs)


def find_job(name: str):
    """The job function called ``name`` in one of the job modules."""
    for module in JOB_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                return fn
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m newsflow", description=__doc__)
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--as-of", dest="as_of")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--show", type=int, default=0)
    args = parser.parse_args(argv)
    job = find_job(args.job)
    spark = builder(f"newsflow-{args.job}").getOrCreate()
    kwargs = {}
    if args.as_of:
        if "as_of" not in inspect.signature(job).parameters:
            raise SystemExit(f"{args.job} takes no --as-of")
        kwargs["as_of"] = datetime.fromisoformat(args.as_of)
    result = job(spark, args.data_dir, **kwargs)
    if args.show or not args.output:
        result.show(args.show or 20, truncate=False)
    else:
        result.write.mode("errorifexists").format(args.format).save(args.output)


if __name__ == "__main__":
    main()
