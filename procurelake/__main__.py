"""Run one job from the command line.

    python -m procurelake <module>.<job> <source_dir> [--show N] [--master URL]

``<module>`` is one of the job modules (warehouse, refine, analytics,
audits, landing, loads, refresh, streaming.orders) and ``<job>`` a
function of it taking (spark, source_dir); e.g.
``python -m procurelake warehouse.top_regions /data/staged``. The result
is printed; jobs that publish also write under the lake folder.
"""

from __future__ import annotations

import argparse
import importlib

from procurelake.session import build_session

MODULES = ("warehouse", "refine", "analytics", "audits", "landing", "loads", "refresh",
           "streaming.orders")


def resolve(name: str):
    module_name, _, function = name.rpartition(".")
    if module_name not in MODULES:
        raise SystemExit(f"unknown job module {module_name!r}; choose from {', '.join(MODULES)}")
    package = "procurelake.streaming" if module_name.startswith("streaming") else "procurelake.plans"
    module = importlib.import_module(f"{package}.{module_name.split('.')[-1]}")
    job = getattr(module, function, None)
    if job is None or function.startswith("_"):
        raise SystemExit(f"no job {function!r} in {module_name}")
    return job


def main() -> None:
    parser = argparse.ArgumentParser(prog="procurelake")
    parser.add_argument("job", help="<module>.<job>, e.g. warehouse.top_regions")
    parser.add_argument("source_dir", help="folder holding the staged source tables")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    args = parser.parse_args()
    job = resolve(args.job)
    spark = build_session(f"procurelake {args.job}", args.master)
    job(spark, args.source_dir).show(args.show, truncate=False)


if __name__ == "__main__":
    main()
