"""Command-line runner: ``python -m tillroll.plans.cli REPORT --data DIR [--out DIR] ...``.

Runs one report job on a Spark session (configured by ``spark-submit`` or the usual
Spark environment) and writes the result table to ``--out``; without ``--out`` it
prints the first rows.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from tillroll.plans import jobs, nightly, streaming_jobs
from tillroll.plans.settings import apply_recommended


def available() -> dict:
    found = {}
    for module in (jobs, streaming_jobs, nightly):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv=None) -> int:
    reports = available()
    p = argparse.ArgumentParser(description="Run one tillroll report.")
    p.add_argument("report", choices=sorted(reports))
    p.add_argument("--data", required=True, help="folder holding the <table>.parquet inputs")
    p.add_argument("--out", help="folder to write the result table to")
    p.add_argument("--tenant", type=int, help="tenant to report on")
    p.add_argument("--start", help="first day of the period (YYYY-MM-DD)")
    p.add_argument("--end", help="last day of the period (YYYY-MM-DD)")
    p.add_argument("--as-of", dest="as_of", help="last day of the default trailing period")
    p.add_argument("--state", help="streaming reports: folder of the query's saved progress")
    p.add_argument("--top", dest="n", type=int, help="number of products, bundles or rows to list")
    p.add_argument("--min-support", type=float, help="basket reports: smallest share of baskets")
    p.add_argument("--min-lift", type=float, help="basket reports: smallest lift of a rule")
    p.add_argument("--by", choices=("product", "category"), help="product_overview: what to list")
    p.add_argument("--metric", choices=("revenue", "units"), help="product_overview: what to rank by")
    p.add_argument("--direction", choices=("top", "bottom"), help="product_overview: best or worst sellers")
    p.add_argument("--rejected-out", dest="rejected_output", help="load_monthly_spend: folder for rows with a malformed month")
    args = p.parse_args(argv)
    fn = reports[args.report]
    params = inspect.signature(fn).parameters
    given = {k: v for k, v in vars(args).items() if v is not None and k not in ("report", "data", "out")}
    given |= {"tenant_id": given.pop("tenant")} if "tenant" in given else {}
    unused = sorted(set(given) - set(params))
    if unused:
        p.error(f"{args.report} takes no {', '.join(unused)}")
    kwargs = dict(given)
    if args.out:
        kwargs["output" if "output" in params else "table"] = args.out
    spark = SparkSession.builder.appName(f"tillroll-{args.report}").getOrCreate()
    apply_recommended(spark)
    df = fn(spark, args.data, **kwargs)
    if not args.out:
        df.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
