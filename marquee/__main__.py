"""Run one catalog job from the command line.

    python -m marquee genre_roi /data/landed --show 20
    python -m marquee build_star_schema /data/landed
    python -m marquee top_grossing_actors /data/landed --out /data/reports/top_actors

Jobs are the functions of ``marquee.jobs`` that take a session and the folder
of landed tables. ``--out`` writes the result as Parquet (replacing the
folder); otherwise the first rows are printed. Submit with spark-submit to
run on a cluster; the session settings come from the submit command.
"""

from __future__ import annotations

import argparse
import inspect

from marquee import jobs
from marquee.session import build_session


def job_names() -> list[str]:
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        params = list(inspect.signature(fn).parameters.values())
        required = [p.name for p in params if p.default is inspect.Parameter.empty]
        if not name.startswith("_") and fn.__module__ == jobs.__name__ and required == ["spark", "data_dir"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m marquee", description="Run one catalog job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("data_dir", help="folder holding the landed Parquet tables")
    parser.add_argument("--out", help="write the result here as Parquet instead of printing it")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    args = parser.parse_args(argv)
    spark = build_session()
    result = getattr(jobs, args.job)(spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
