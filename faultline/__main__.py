"""Command line: run a scoring job or any table job over a folder of tables.

    python -m faultline score --tables DIR --out PATH [--plan single|ensemble]
    python -m faultline job NAME --tables DIR [--out PATH]

`score` writes the submission CSV (one file, ordered by ID) and prints the
report figures; `job` writes the job's result as Parquet, or shows it.
"""

from __future__ import annotations

import argparse
import logging

from faultline.plans import jobs, model_jobs, review_jobs, scoring
from faultline.session import configure, local_session
from faultline.sources.readings import TEST, TRAIN, read_table


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="faultline")
    sub = parser.add_subparsers(dest="command", required=True)
    s = sub.add_parser("score", help="train, tune and write a submission")
    s.add_argument("--tables", required=True)
    s.add_argument("--out", required=True)
    s.add_argument("--plan", choices=["single", "ensemble"], default="ensemble")
    j = sub.add_parser("job", help="run one table or model job")
    j.add_argument("name")
    j.add_argument("--tables", required=True)
    j.add_argument("--out")
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    spark = configure(local_session())
    if args.command == "score":
        plan = scoring.SINGLE if args.plan == "single" else scoring.ENSEMBLE
        train, test = read_table(spark, args.tables, TRAIN), read_table(spark, args.tables, TEST)
        report = scoring.run(spark, train, test, plan, output_path=args.out)
        report.classification.show()
        report.importance.where("top").orderBy("rank").show()
        return
    fn = next((getattr(module, args.name) for module in (jobs, model_jobs, review_jobs) if hasattr(module, args.name)), None)
    if fn is None or args.name.startswith("_"):
        parser.error(f"unknown job {args.name}")
    df = fn(spark, args.tables)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(50, truncate=False)


if __name__ == "__main__":
    main()
