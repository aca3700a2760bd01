"""Command line: run one job over a table folder and write its result.

    python -m gleaner list
    python -m gleaner run dated_search_contacts --tables /data/crawl --out /data/out/dated \\
        [--format parquet|json|csv] [--as-of 2024-01-15] [--ledger /data/ledger]
    python -m gleaner run page_store_merge --tables /data/arrived --store /data/current

With ``--ledger`` a contact job checks its addresses against that ledger,
writes its result and then appends the new addresses, so a second run on the
same input appends nothing. ``--store`` names the stored table that a
maintenance job merges into, replaces or writes. ``--as-of``, ``--days-back`` and
``--site-id`` go to the jobs that take them.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from gleaner.plans import contact_jobs, contact_reports, link_reports, listing_health, listing_reports, page_reports, postings
from gleaner.sources.checkpoint import cut_lineage
from gleaner.sources.ledger import append_to_ledger
from gleaner.streaming import jobs as streaming


#: Options that are passed on to the job's parameter of the same name.
PARAMETERS = ("as_of", "days_back", "site_id", "ledger", "store")


def jobs() -> dict:
    """Every job that runs on a table folder alone, ``job(spark, folder, ...)``, by name."""
    found = {}
    for module in (contact_jobs, contact_reports, link_reports, listing_health, listing_reports, page_reports, postings, streaming):
        for name, fn in vars(module).items():
            if inspect.isfunction(fn) and fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters.values())
                optional = all(p.default is not p.empty for p in params[2:])
                if [p.name for p in params[:2]] == ["spark", "folder"] and optional:
                    found[name] = fn
    return found


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="gleaner")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet files")
    run.add_argument("--out", help="output folder for the result (must not exist)")
    run.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    run.add_argument("--as-of", help="the day to run for, as 2024-01-15")
    run.add_argument("--days-back", type=int, help="run for so many days before that day")
    run.add_argument("--site-id", type=int, help="the site to run for")
    run.add_argument("--ledger", help="append the result's email column to this ledger")
    run.add_argument("--store", help="the stored table that the job maintains")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().splitlines()
            print(f"{name}\t{doc[0] if doc else ''}")
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}")
    if not (args.out or args.ledger or args.store):
        parser.error("name a place to write to: --out, --ledger or --store")
    fn = registry[args.job]
    given = {name: getattr(args, name) for name in PARAMETERS if getattr(args, name) is not None}
    for name in given:
        if name not in inspect.signature(fn).parameters:
            parser.error(f"{args.job} takes no --{name.replace('_', '-')}")
    spark = SparkSession.builder.appName(f"gleaner-{args.job}").getOrCreate()
    result = fn(spark, args.tables, **given)
    if args.ledger:
        result = cut_lineage(result)
    if args.out:
        result.write.mode("errorifexists").format(args.format).save(args.out)
    if args.ledger:
        append_to_ledger(result, args.ledger)
    return 0
