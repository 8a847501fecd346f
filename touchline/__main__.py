"""Run one job from the command line.

    python -m touchline <module>.<job> <snapshot_dir> [--out PATH] [--show N]

``<module>`` is one of the modules of ``touchline.plans`` or
``touchline.streaming`` (for example ``mart_jobs.top_scorers_by_competition_season``
or ``layer_jobs.full_refresh_run``). The result is written as Parquet to
``--out`` when given, and its first rows printed with ``--show``.
"""

from __future__ import annotations

import argparse
import importlib

from touchline.session import build_session


def resolve(name: str):
    module, _, job = name.rpartition(".")
    for package in ("touchline.plans", "touchline.streaming"):
        try:
            mod = importlib.import_module(f"{package}.{module}")
        except ModuleNotFoundError:
            continue
        if hasattr(mod, job):
            return getattr(mod, job)
    raise SystemExit(f"no job named {name}")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="touchline", description="Run one touchline job.")
    parser.add_argument("job", help="module.job, e.g. mart_jobs.player_season_performance")
    parser.add_argument("snapshot_dir", help="folder holding <table>.parquet for each source table")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    df = resolve(args.job)(spark, args.snapshot_dir)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    if args.show:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
