"""Command line: run one report job over landed text files, or store one result table.

    spark-submit --py-files kudos.zip kudos/__main__.py photo_impact /landing/posts
    python -m kudos movie_average /landing/ratings --output /reports/avg --strict
    python -m kudos latest_ratings /data/tables --output /tables/latest_ratings

The input folder is the only required argument.  The report is written as
text lines next to it (``<input>-<job>-report``) unless ``--output`` says
otherwise, and malformed lines go to ``<input>-<job>-quarantine`` (Parquet).  Result
tables are computed from the folder of typed tables and written as Parquet, to
``<input>-<job>`` by default.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from kudos.functions.columns import NEW_YORK
from kudos.plans.jobs import JOB_NAMES, run_job
from kudos.plans.outputs import KEPT_TABLES, save_table


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="kudos", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=[*JOB_NAMES, *KEPT_TABLES])
    parser.add_argument("input", help="folder of headerless CSV text files, or of tables")
    parser.add_argument("--output", help="report or table folder")
    parser.add_argument("--quarantine", help="quarantine folder (Parquet)")
    parser.add_argument(
        "--strict", action="store_true", help="fail on the first malformed line, write nothing"
    )
    parser.add_argument("--zone", default=NEW_YORK, help="time zone of the hours in hour_impact")
    args = parser.parse_args(argv)
    base = args.input.rstrip("/")
    output = args.output or f"{base}-{args.job}{'' if args.job in KEPT_TABLES else '-report'}"
    quarantine = None if args.strict else (args.quarantine or f"{base}-{args.job}-quarantine")
    spark = SparkSession.builder.appName(f"kudos-{args.job}").getOrCreate()
    if not spark.conf.get("spark.checkpoint.dir", None):
        # Beside the report, where all executors can write.
        spark.sparkContext.setCheckpointDir(f"{output}-work")
    if args.job in KEPT_TABLES:
        save_table(spark, args.job, args.input, output)
        return
    run_job(spark, args.job, args.input, output, quarantine, strict=args.strict, zone=args.zone)


if __name__ == "__main__":
    main()
