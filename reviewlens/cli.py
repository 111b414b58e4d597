"""Command line: run one job over a data folder and store its result.

    spark-submit reviewlens/__main__.py top_products_per_month /data/reviews /out/top5
    python -m reviewlens list

The result is written as Parquet to ``<output>/result`` unless the job
already stores it there; jobs with text outputs write them beside it.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from reviewlens.plans import affinity_jobs, file_jobs, graph_jobs, model_jobs, ranking_jobs, review_jobs, sql_jobs, text_jobs

MODULES = (ranking_jobs, review_jobs, affinity_jobs, sql_jobs, file_jobs, graph_jobs, model_jobs, text_jobs)


def jobs() -> dict:
    """Every job, by name: functions of the session and an input path in the plans modules."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if not name.startswith("_") and fn.__module__ == module.__name__ and params[:2] in (["spark", "data_dir"], ["spark", "path"]):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="reviewlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("data_dir", nargs="?", help="folder of Parquet tables, or for jobs named from_text_path a text file or folder")
    parser.add_argument("output", nargs="?", help="folder for the result and text outputs")
    args = parser.parse_args(argv)
    available = jobs()
    if args.job == "list":
        for name in sorted(available):
            summary = (available[name].__doc__ or '').strip().splitlines()
            print(f"{name}: {summary[0] if summary else ''}")
        return 0
    if args.job not in available or not args.data_dir or not args.output:
        parser.error(f"need a job from 'list', a data folder and an output folder; got {args.job!r}")
    from reviewlens.session import build_session

    spark = build_session()
    fn = available[args.job]
    takes_output = "output_dir" in inspect.signature(fn).parameters
    result = fn(spark, args.data_dir, output_dir=args.output) if takes_output else fn(spark, args.data_dir)
    if not takes_output:
        result.write.parquet(f"{args.output.rstrip('/')}/result")
    return 0


if __name__ == "__main__":
    sys.exit(main())
