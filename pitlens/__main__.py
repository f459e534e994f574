"""Run one query and write its result as Parquet.

    python -m pitlens QUERY TABLE_FOLDER OUTPUT_FOLDER [--as-of "2025-03-15 00:00:00"]
    python -m pitlens --list

``QUERY`` is the name of a plan function (for example ``card_counting_alerts``
or ``threat_queue``); ``TABLE_FOLDER`` holds the stored tables. The output
folder must not exist yet.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pitlens.plans import audits, casework, detection, dimensions, feed, monitoring, reports, teams
from pitlens.session import build_session

PLAN_MODULES = (detection, feed, reports, teams, audits, casework, monitoring, dimensions)


def plan_functions() -> dict:
    """Every public function of the plan modules that takes (spark, base)."""
    found = {}
    for module in PLAN_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m pitlens", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("query", nargs="?")
    parser.add_argument("base", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--as-of", default=None, help="reference time, UTC")
    parser.add_argument("--list", action="store_true", help="list the queries")
    args = parser.parse_args(argv)
    plans = plan_functions()
    if args.list:
        print("\n".join(sorted(plans)))
        return 0
    if not (args.query and args.base and args.output) or args.query not in plans:
        parser.print_usage()
        return 2
    fn = plans[args.query]
    kwargs = {}
    if args.as_of and "as_of" in inspect.signature(fn).parameters:
        kwargs["as_of"] = args.as_of
    spark = build_session()
    fn(spark, args.base, **kwargs).write.parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
