"""Run one job over a folder of tables: ``python -m deskflow JOB FOLDER [--out PATH] [--show N]``.

``--out`` writes the result as Parquet; otherwise the first rows are shown.
``python -m deskflow --list`` names every job.
"""

from __future__ import annotations

import argparse
import inspect

from deskflow.plans import changes, dashboards, reports, sources, streaming, views
from deskflow.session import build_session

MODULES = (reports, views, changes, sources, streaming, dashboards)


def jobs() -> dict[str, object]:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_") \
                    and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def main() -> None:
    parser = argparse.ArgumentParser(prog="deskflow", description=__doc__)
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args()
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return
    spark = build_session(args.master)
    df = available[args.job](spark, args.folder)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=80)


if __name__ == "__main__":
    main()
