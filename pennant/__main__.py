"""Command line: run one job and store its result.

    python -m pennant list
    python -m pennant run JOB TABLES_DIR --output OUT [--master URL]
    python -m pennant clean-text SRC DST --aliases PATH --areas PATH
    python -m pennant count-text SRC DST [--named] [--since YEAR]

``run`` executes a job over a folder of Parquet tables and writes the rows it
returns to ``OUT`` as Parquet.  The text commands clean raw finals text and
count cleaned text; ``--aliases`` and ``--areas`` name Parquet tables.
"""

from __future__ import annotations

import argparse
import sys

from pennant.plans import runs, textfiles
from pennant.session import build_session


def job_names() -> list[str]:
    """The names accepted by ``run``: every ``run_<job>`` in :mod:`pennant.plans.runs`."""
    return sorted(name[len("run_"):] for name in dir(runs) if name.startswith("run_"))


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run the command and return the exit code."""
    parser = argparse.ArgumentParser(prog="python -m pennant")
    parser.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job over a folder of tables")
    run.add_argument("job", choices=job_names())
    run.add_argument("tables_dir")
    run.add_argument("--output", required=True)
    clean = sub.add_parser("clean-text", help="clean raw finals text into cleaned text")
    clean.add_argument("src")
    clean.add_argument("dst")
    clean.add_argument("--aliases", required=True)
    clean.add_argument("--areas", required=True)
    clean.add_argument("--quarantine", help="set malformed lines aside in this folder instead of failing")
    count = sub.add_parser("count-text", help="count cleaned text into route outputs")
    count.add_argument("src")
    count.add_argument("dst")
    count.add_argument("--named", action="store_true", help="write the three named area files")
    count.add_argument("--since", type=int, default=None, help="count only seasons from YEAR on")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(job_names()))
        return 0
    spark = build_session(args.master)
    if args.command == "run":
        getattr(runs, f"run_{args.job}")(spark, args.tables_dir).write.mode("errorifexists") \
            .parquet(args.output)
    elif args.command == "clean-text":
        aliases, areas = spark.read.parquet(args.aliases), spark.read.parquet(args.areas)
        if args.quarantine:
            textfiles.clean_text_folder(spark, args.src, args.dst, args.quarantine, aliases, areas)
        else:
            textfiles.clean_finals(spark, args.src, args.dst, aliases, areas)
    elif args.named:
        if args.since is None:
            textfiles.titles_to_named_files(spark, args.src, args.dst)
        else:
            textfiles.titles_since(spark, args.src, args.dst, args.since, named=True)
    elif args.since is None:
        textfiles.titles_by_area(spark, args.src, args.dst)
    else:
        textfiles.titles_since(spark, args.src, args.dst, args.since)
    return 0


if __name__ == "__main__":
    sys.exit(main())
