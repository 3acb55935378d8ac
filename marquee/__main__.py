"""Command line: run the report job or the streaming report.

    spark-submit marquee/__main__.py report --tables s3a://bucket/catalogue \\
        --output s3a://bucket/reports/today
    spark-submit marquee/__main__.py report --jdbc-host db --jdbc-port 5432 \\
        --jdbc-database catalogue --jdbc-user reader --password-env CATALOGUE_PASSWORD \\
        --output s3a://bucket/reports/today
    spark-submit marquee/__main__.py stream --tables s3a://bucket/catalogue \\
        --credits s3a://bucket/credits --output s3a://bucket/streams/report

The database password is read from the named environment variable, so it
never appears on a command line or in a log.
"""

from __future__ import annotations

import argparse
import logging
import os
import sys

from marquee.operators.filters import LONG_FILM_MINUTES


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="marquee", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)

    report = sub.add_parser("report", help="validate the inputs, write the report and its lines")
    report.add_argument("--tables", help="folder with film, actor and film_actor Parquet tables")
    report.add_argument("--catalog", action="store_true", help="read the tables from the catalog")
    report.add_argument("--database", help="catalog database holding the tables")
    report.add_argument("--jdbc-host")
    report.add_argument("--jdbc-port", type=int, default=5432)
    report.add_argument("--jdbc-database")
    report.add_argument("--jdbc-user")
    report.add_argument("--password-env", help="environment variable holding the password")
    report.add_argument("--partitions", type=int, help="parallel range reads per table")
    report.add_argument("--output", required=True, help="folder for the report and its lines")
    report.add_argument("--min-length", type=int, default=LONG_FILM_MINUTES)
    report.add_argument(
        "--print", action="store_true", help="also print the lines, one partition at a time"
    )

    stream = sub.add_parser("stream", help="keep the report current over arriving credits")
    stream.add_argument("--tables", required=True, help="folder with film and actor tables")
    stream.add_argument("--credits", required=True, help="folder where credit files arrive")
    stream.add_argument("--output", required=True, help="checkpoint and published results")
    stream.add_argument("--every", default=None, help="trigger interval, e.g. '1 minute'")
    stream.add_argument("--min-length", type=int, default=LONG_FILM_MINUTES)
    stream.add_argument("--files-per-batch", type=int, default=1000)
    return parser


def _source(spark, args):
    from marquee.sources import CatalogSource, JdbcConnection, JdbcSource, ParquetFolderSource
    from marquee.sources.jdbc import FILM_SMALLINT_COLUMNS

    if args.jdbc_host:
        if args.password_env and args.password_env not in os.environ:
            raise SystemExit(f"the environment variable {args.password_env} is not set")
        password = os.environ[args.password_env] if args.password_env else ""
        conn = JdbcConnection(
            args.jdbc_host, args.jdbc_port, args.jdbc_database, args.jdbc_user, password
        )
        split = {"film": "film_id", "actor": "actor_id", "film_actor": "film_id"}
        return JdbcSource(spark, conn, split, args.partitions, {"film": FILM_SMALLINT_COLUMNS})
    if args.catalog or args.database:
        return CatalogSource(spark, args.database)
    if not args.tables:
        raise SystemExit("give --tables, --catalog or --jdbc-host")
    return ParquetFolderSource(spark, args.tables)


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    handler = logging.StreamHandler()
    handler.setFormatter(logging.Formatter("%(message)s"))
    logger = logging.getLogger("marquee")
    logger.addHandler(handler)
    logger.setLevel(logging.INFO)

    from marquee.session import build_session

    spark = build_session(app_name=f"marquee-{args.command}")
    if args.command == "report":
        from marquee.plans.report_job import run_report_job

        run = run_report_job(spark, _source(spark, args), args.output, args.min_length)
        print(f"report: {run.report_path}\nlines: {run.lines_path}")
        if args.print:
            from marquee.sources import read_lines

            for row in read_lines(spark, run.lines_path).toLocalIterator():
                print(row["value"])
        return 0

    from marquee.sources import ParquetFolderSource, load_tables
    from marquee.streaming import credit_stream, publish_initial, start_report_stream

    lookups = load_tables(ParquetFolderSource(spark, args.tables), ["film", "actor"])
    publish_initial(spark, lookups["actor"], args.output)
    query = start_report_stream(
        spark,
        credit_stream(spark, args.credits, max_files_per_trigger=args.files_per_batch),
        lookups["film"],
        lookups["actor"],
        args.output,
        args.min_length,
        available_now=args.every is None,
        processing_time=args.every,
    )
    query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
