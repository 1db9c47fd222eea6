"""Run one job from the command line and save or show its result.

    python -m targetflow.cli promote_pillar /data/planning --pillar VET --snapshot 2026P12
    python -m targetflow.cli top_customers_by_gsv /data/planning --out /data/reports/top

Parameters are the job's keyword parameters; dates are given as YYYY-MM-DD and
lists (pillars of a submission batch) as comma-separated names. Without
``--out`` the first rows are printed.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from targetflow.plans import corrections, cycle, forecasts, jobs, streams
from targetflow.session import build_session

MODULES = (jobs, cycle, streams, forecasts, corrections)


def find_job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if inspect.isfunction(fn) and fn.__module__ == module.__name__ and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def _convert(value: str, kind: str):
    """The value as its parameter's annotation asks; a length of time is given in hours."""
    kinds = {"dt.datetime": dt.datetime.fromisoformat, "dt.date": dt.date.fromisoformat, "int": int,
             "dt.timedelta": lambda hours: dt.timedelta(hours=float(hours))}
    return kinds.get(kind.split(" | ")[0], str)(value)


def parse(argv: list[str]):
    parser = argparse.ArgumentParser(description="Run a targetflow job")
    parser.add_argument("job")
    parser.add_argument("base_dir", help="folder holding one <table>.parquet per table")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    known, rest = parser.parse_known_args(argv)
    fn = find_job(known.job)
    params = inspect.signature(fn).parameters
    extra = argparse.ArgumentParser()
    for name, p in list(params.items())[2:]:
        extra.add_argument(f"--{name}", default=None)
    values = vars(extra.parse_args(rest))
    kwargs = {}
    for name, raw in values.items():
        if raw is None:
            continue
        if name == "pillars":
            kwargs[name] = [v for v in raw.split(",") if v]
        else:
            kwargs[name] = _convert(raw, params[name].annotation)
    return known, fn, kwargs


def main(argv: list[str] | None = None) -> None:
    known, fn, kwargs = parse(sys.argv[1:] if argv is None else argv)
    spark = build_session(app_name=f"targetflow-{known.job}")
    result = fn(spark, known.base_dir, **kwargs)
    if known.out:
        result.write.mode("errorifexists").parquet(known.out)
    else:
        result.show(known.show, truncate=False)


if __name__ == "__main__":
    main()
