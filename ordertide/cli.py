"""Command-line interface. Each command runs a job function whose signature defines its arguments."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict

from ordertide.errors import InputError
from ordertide.functions.notations import LENIENT_FORMATS, STRICT_FORMATS
from ordertide.jobs import (
    dashboard,
    etl,
    exports,
    forecasting,
    maintenance,
    model_selection,
    partners,
    planning,
    publication,
    reporting,
    scoring,
    typed_load,
    warehouse,
)
from ordertide.operators.roles import ROLE_RULES
from ordertide.plans import catalogue
from ordertide.policy import DEFAULT_POLICY, Policy
from ordertide.session import build_session
from ordertide.streaming import change_feed, ingest, monitors
from ordertide.streaming.runner import Pace

COMMANDS = {
    "etl": etl.run_etl,
    "reports": reporting.run_reports,
    "forecast": forecasting.run_forecast_report,
    "dashboard": dashboard.refresh_dashboard,
    "publish": publication.publish_edition,
    "csv-to-report": forecasting.run_csv_to_report,
    "sql": warehouse.run_sql,
    "query": catalogue.store_query,
    "folders": warehouse.list_folders,
    "clean-up": maintenance.clean_up_table,
    "build-star": warehouse.build_star,
    "tune-forest": model_selection.tune_forest,
    "predict-sales": model_selection.predict_sales,
    "train-sales-model": scoring.train_sales_model,
    "score-changed-lines": scoring.score_changed_lines,
    "sku-master": planning.build_sku_master,
    "plan-outlook": planning.refresh_plan_outlook,
    "load-typed-orders": typed_load.load_typed_orders,
    "load-partner-files": partners.load_partner_files,
    "any-layout-etl": partners.run_any_layout_etl,
    "upsert-fact": maintenance.upsert_fact,
    "store-product-names": maintenance.store_product_names,
    "append-product-names": maintenance.append_product_names,
    "store-monthly-totals": maintenance.store_monthly_totals,
    "refresh-monthly-totals": maintenance.refresh_monthly_totals,
    "export-clean-csv": exports.export_clean_csv,
    "fill-approximately": exports.fill_approximately,
    "quarantine": exports.quarantine_bad_lines,
    "review-lines": exports.review_order_lines,
    "stream-ingest": ingest.ingest_csv_lines,
    "stream-monthly-sales": monitors.track_monthly_sales,
    "stream-late-alerts": monitors.watch_late_rates,
    "stream-line-states": change_feed.track_line_states,
    "stream-risk-scores": change_feed.score_updates,
}

ARGUMENT_HELP = {
    "source": "the input file or folder",
    "history": "the order history, in Parquet",
    "updates": "the change feed, in Parquet",
    "plan": "the plan entries, in Parquet",
    "model": "the folder of the stored model",
    "table": "the folder of one stored table",
    "warehouse": "the folder of the star schema",
    "output": "the folder for the results",
    "statement": "one Spark SQL statement",
    "query": "the name of one of the queries below",
    "data_dir": "the folder of Parquet feeds",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, print the first rows of its result, and return the exit status."""
    args = _parse_args(argv)
    job, cores, num_rows = (args.pop(name) for name in ("job", "local", "show"))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        result_df = job(build_session(f"ordertide {job.__name__}", cores), **args)
    except InputError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    if result_df is not None and num_rows:
        is_nested = any("<" in dtype for _, dtype in result_df.dtypes)
        result_df.show(
            num_rows, truncate=100 if is_nested else False, vertical=is_nested
        )
    return 0


def _parse_args(argv: Sequence[str] | None) -> dict:
    parser = _build_parser()
    args = vars(parser.parse_args(argv))
    if "roles" in args:
        args["roles"] = dict(args["roles"])
    if "policy" in args:
        try:
            args["policy"] = Policy.parse(args["policy"])
        except ValueError as error:
            parser.error(str(error))
    return args


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "ordertide",
        description="Order analytics on Spark.",
        epilog="@FILE stands for the arguments in that file, one per line.",
        fromfile_prefix_chars="@",
    )
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    parser.add_argument(
        "--show", type=int, default=30, metavar="ROWS", help="result rows to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=description,
            epilog=(
                catalogue.format_query_list() if job is catalogue.store_query else None
            ),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_job_arguments(subparser, job)
    return parser


def _add_job_arguments(subparser: argparse.ArgumentParser, job: Callable) -> None:
    subparser.set_defaults(job=job)
    for name in inspect.signature(job).parameters:
        if name in ARGUMENT_HELP:
            subparser.add_argument(name, help=ARGUMENT_HELP[name])
        elif name == "roles":
            subparser.add_argument(
                "--role",
                dest=name,
                type=_role_choice,
                action="append",
                default=[],
                metavar="ROLE=COLUMN",
                help="the normalised name of the column that plays a role",
            )
        elif name == "policy":
            defaults = [
                f"{rule}={value:g}" for rule, value in asdict(DEFAULT_POLICY).items()
            ]
            subparser.add_argument(
                "--set",
                dest=name,
                action="append",
                default=[],
                metavar="RULE=VALUE",
                help=f"change a business rule; the defaults are {', '.join(defaults)}",
            )
        elif name == "multiline":
            subparser.add_argument(
                "--multiline",
                action="store_true",
                help="allow line breaks in quoted fields, at the price of one task per file",
            )
        elif name == "notations":
            subparser.add_argument(
                "--everyday-notations",
                dest=name,
                action="store_const",
                const=LENIENT_FORMATS,
                default=STRICT_FORMATS,
                help="also read times such as 9:05:30.25 and numbers such as +2, .5 and 1e-3",
            )
        elif name == "pace":
            subparser.add_argument(
                "--every",
                dest=name,
                type=Pace,
                default=Pace(),
                metavar="INTERVAL",
                help='keep running and look for new files this often, such as "5 minutes"',
            )


def _role_choice(text: str) -> tuple[str, str]:
    role, _, column = text.partition("=")
    if role not in ROLE_RULES or not column:
        valid_roles = ", ".join(ROLE_RULES)
        raise argparse.ArgumentTypeError(
            f"expected ROLE=COLUMN with one of {valid_roles}"
        )
    return role, column
