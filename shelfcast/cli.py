"""The command line: one subcommand per job. Run ``python -m shelfcast --help`` for the list."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfcast import queries
from shelfcast.operators.demand import daily_demand
from shelfcast.operators.reports import series_slice
from shelfcast.plans import (
    current_forecasts,
    header_load,
    retrain,
    sales_table,
    saved_models,
    weekly_refresh,
)
from shelfcast.plans.dashboard import refresh_dashboard, build_series_chart
from shelfcast.plans.end_to_end import run_end_to_end
from shelfcast.plans.exports import export_sales
from shelfcast.plans.forecast_run import run_forecast
from shelfcast.plans.nightly import NightlyState
from shelfcast.plans.quarantine import load_with_quarantine
from shelfcast.schemas import CORRECTIONS_SCHEMA, ISSUED_FORECAST_SCHEMA, SALES_SCHEMA
from shelfcast.session import start_session
from shelfcast.settings import BoostingSettings, ForecastSettings, ReorderPolicy
from shelfcast.sources import tables
from shelfcast.sources.result_csv import read_results
from shelfcast.sources.sales_csv import read_deliveries, read_sales_csv
from shelfcast.sources.stored_table import StoredTable
from shelfcast.streaming import alerts, demand, forecasts, ingest, store_figures
from shelfcast.streaming.runner import Feed

Arguments = argparse.Namespace

MAX_DISPLAY_ROWS = 20

# The streaming jobs that read a single feed and nothing else.
SIMPLE_STREAMS = {
    "ingest-csv": ingest.ingest_csv_files,
    "ingest-lines": ingest.ingest_lines,
    "daily-demand": demand.keep_daily_demand,
    "weekly-demand": demand.keep_weekly_demand,
    "product-velocity": demand.keep_product_velocity,
    "anomaly-alerts": alerts.keep_anomaly_alerts,
    "reorder-advice": forecasts.keep_reorder_advice,
}


def load(spark: SparkSession, args: Arguments) -> None:
    """Replace the sales table with delivered CSV files, refusing any file with a bad record, and publish the views."""
    report = sales_table.load_sales(spark, args.input, args.table, args.folder)
    report.refused_files.show(MAX_DISPLAY_ROWS, truncate=False)


def load_by_header(spark: SparkSession, args: Arguments) -> None:
    """Replace the sales table with the good records of CSV files, whose headers may name the columns in any order."""
    _write_or_show(
        header_load.load_by_header(
            read_deliveries(spark, args.input), args.table, args.folder
        ),
        args,
    )


def load_forgiving(spark: SparkSession, args: Arguments) -> None:
    """Load the good records of delivered CSV files, set the bad ones aside, and reconcile the counts per file."""
    _write_or_show(
        load_with_quarantine(read_deliveries(spark, args.input), args.folder), args
    )


def merge_files(spark: SparkSession, args: Arguments) -> None:
    """Merge new and resent CSV files into a stored sales table."""
    sales_table.merge_files(
        StoredTable.open(spark, args.folder), read_deliveries(spark, args.input)
    )


def correct(spark: SparkSession, args: Arguments) -> None:
    """Apply corrections to a stored sales table, and refresh the weeks they touch in a stored weekly table."""
    table = StoredTable.open(spark, args.folder)
    corrections = tables.read(spark, args.corrections, CORRECTIONS_SCHEMA)
    sales_table.apply_corrections(table, corrections)
    if args.weekly:
        weekly = weekly_refresh.get_weekly_table(spark, args.weekly)
        if weekly.exists():
            weekly_refresh.refresh_weekly_demand(weekly, table.read(), corrections)
        else:
            weekly_refresh.rebuild_weekly_demand(weekly, table.read())


def publish(spark: SparkSession, args: Arguments) -> None:
    """Fold a stored sales table's changes in, and show it in the catalog with the four demand views."""
    sales_table.publish(StoredTable.open(spark, args.folder), args.table)


def export(spark: SparkSession, args: Arguments) -> None:
    """Export sales as CSV files in date, store and product order."""
    export_sales(_load_sales(spark, args), args.folder)


def forecast(spark: SparkSession, args: Arguments) -> None:
    """Validate and fit a model per series, and write the forecast, its metrics and reorder recommendations."""
    daily = (
        spark.table(args.view) if args.view else daily_demand(_load_sales(spark, args))
    )
    run_forecast(daily, args.folder, *_build_forecast_config(args))


def dashboard(spark: SparkSession, args: Arguments) -> None:
    """Refresh the dashboard's data sets from the sales and the three CSV results of a forecast."""
    data_sets = refresh_dashboard(
        _load_sales(spark, args), read_results(spark, args.results), args.folder
    )
    data_sets["headline"].show(truncate=False)


def run_all(spark: SparkSession, args: Arguments) -> None:
    """Go from sales CSV files to table, views, forecast, orders and figures, resuming a run that stopped."""
    run_end_to_end(
        spark, args.input, args.folder, args.table, *_build_forecast_config(args)
    ).headline().show(truncate=False)


def nightly_start(spark: SparkSession, args: Arguments) -> None:
    """Store sales with their forecast, metrics and recommendations, as the state that nightly runs keep current."""
    NightlyState(spark, args.folder, args.table, *_build_forecast_config(args)).start(
        _load_sales(spark, args)
    )


def nightly(spark: SparkSession, args: Arguments) -> None:
    """Take new sales files and corrections into a stored state, refitting only the series that they change."""
    NightlyState(spark, args.folder, args.table, *_build_forecast_config(args)).refresh(
        args.input, args.corrections
    )


def chart(spark: SparkSession, args: Arguments) -> None:
    """Give one store and product's last 60 actual days and its forecast from a run's results."""
    _write_or_show(
        build_series_chart(
            _load_sales(spark, args), args.results, args.store, args.product
        ),
        args,
    )


def show_series(spark: SparkSession, args: Arguments) -> None:
    """Fetch all sales rows of one store and product, with the planners' forecasts or those of a forecast run."""
    if args.results:
        expected = read_results(spark, args.results).forecast
    else:
        expected = tables.planner_forecasts(spark, args.data_dir)
    _write_or_show(
        series_slice(
            tables.sales(spark, args.data_dir), expected, args.store, args.product
        ),
        args,
    )


def merge_forecasts(spark: SparkSession, args: Arguments) -> None:
    """Merge issued forecasts into a stored table of current forecasts."""
    table = current_forecasts.get_issue_table(spark, args.folder)
    current_forecasts.merge_issues(
        table, tables.read(spark, args.forecasts, ISSUED_FORECAST_SCHEMA)
    )
    _write_or_show(current_forecasts.current_forecasts(table), args)


def train(spark: SparkSession, args: Arguments) -> None:
    """Train a model per series on the sales up to a cutoff, and save them in a model store."""
    saved_models.train_and_save(_load_sales(spark, args), lit(args.cutoff), args.folder)


def score(spark: SparkSession, args: Arguments) -> None:
    """Predict the days after the cutoff with the models in a model store, training nothing."""
    _write_or_show(
        saved_models.score_with_saved_models(_load_sales(spark, args), args.folder),
        args,
    )


def refit(spark: SparkSession, args: Arguments) -> None:
    """Keep a stored forecast current, fitting only the series with new sales or new corrections."""
    table = retrain.get_forecast_table(spark, args.folder)
    sales = _load_sales(spark, args)
    retrain.retrain_corrected_series(
        table, sales, tables.read(spark, args.corrections, CORRECTIONS_SCHEMA)
    )
    retrain.forecast_new_sales(table, sales)


def stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job on a landing folder. Running it again resumes where it ended."""
    feed = partial(Feed, spark, files_per_batch=args.files_per_batch)
    if args.job == "store-figures":
        job = partial(
            store_figures.keep_store_figures,
            _load_sales(spark, args),
            feed(args.landing),
        )
    elif args.job == "forecast-monitor":
        if not args.forecast_landing:
            raise SystemExit("forecast-monitor needs --forecast-landing")
        job = partial(
            forecasts.keep_forecast_monitor,
            feed(args.landing),
            feed(args.forecast_landing),
        )
    else:
        job = partial(SIMPLE_STREAMS[args.job], feed(args.landing))
    job(args.folder, args.interval).awaitTermination()


def show_table(spark: SparkSession, args: Arguments) -> None:
    """Read any stored table that a job keeps."""
    _write_or_show(StoredTable.open(spark, args.folder).read(), args)


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a ready-made query on a data folder."""
    _write_or_show(queries.by_name()[args.name](spark, args.data_dir), args)


def _load_sales(spark: SparkSession, args: Arguments) -> DataFrame:
    if args.sales_table:
        return spark.table(args.sales_table)
    if args.sales_folder:
        return StoredTable.open(spark, args.sales_folder).read().to(SALES_SCHEMA)
    if args.sales_csv:
        return read_sales_csv(spark, args.sales_csv)
    if args.sales_parquet:
        return tables.read(spark, args.sales_parquet, SALES_SCHEMA)
    raise SystemExit(
        "name the sales with --sales-table, --sales-folder, --sales-csv or --sales-parquet"
    )


def _build_forecast_config(args: Arguments) -> tuple[ForecastSettings, ReorderPolicy]:
    boosting = BoostingSettings(trees=args.trees, depth=args.depth)
    return ForecastSettings(args.horizon_days, boosting=boosting), ReorderPolicy(
        args.lead_days, args.safety_days
    )


def _write_or_show(rows: DataFrame, args: Arguments) -> None:
    if args.output:
        rows.write.parquet(args.output)
    else:
        rows.show(MAX_DISPLAY_ROWS, truncate=False)


def _build_parent_parsers() -> tuple[argparse.ArgumentParser, ...]:
    """The groups of options that several commands take: a source of sales, forecast rules, and an output."""
    sales, rules, output = (argparse.ArgumentParser(add_help=False) for _ in range(3))
    source = sales.add_mutually_exclusive_group()
    source.add_argument("--sales-table", help="a catalog table, such as retail.sales")
    source.add_argument(
        "--sales-folder", help="the folder of a stored sales table; needs no metastore"
    )
    source.add_argument(
        "--sales-csv", help="sales CSV files, all of whose records must be good"
    )
    source.add_argument("--sales-parquet", help="Parquet files with the sales columns")
    defaults = {
        "--horizon-days": ForecastSettings.horizon_days,
        "--lead-days": ReorderPolicy.lead_days,
        "--safety-days": ReorderPolicy.safety_days,
        "--trees": BoostingSettings.trees,
        "--depth": BoostingSettings.depth,
    }
    for flag, default in defaults.items():
        rules.add_argument(flag, type=int, default=default, help="default: %(default)s")
    output.add_argument(
        "--output",
        help=f"a new folder for the whole result as Parquet; else {MAX_DISPLAY_ROWS} rows are shown",
    )
    return sales, rules, output


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfcast", description="Retail demand forecasting and replenishment."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    sales, rules, output = _build_parent_parsers()

    def add(
        job: Callable, *positionals: str, options: Sequence = ()
    ) -> argparse.ArgumentParser:
        name = job.__name__.replace("_", "-")
        command = commands.add_parser(
            name, help=job.__doc__, description=job.__doc__, parents=options
        )
        command.set_defaults(command=job)
        for positional in positionals:
            command.add_argument(positional)
        return command

    for loader in add(load, "input", "table"), add(
        load_by_header, "input", "table", options=[output]
    ):
        loader.add_argument(
            "--folder", help="where the table's files go; default: the warehouse"
        )
    add(load_forgiving, "input", "folder", options=[output])
    add(merge_files, "input", "folder")
    add(correct, "corrections", "folder").add_argument(
        "--weekly", help="the folder of a stored weekly demand table"
    )
    add(publish, "folder", "table")
    add(export, "folder", options=[sales])
    add(forecast, "folder", options=[sales, rules]).add_argument(
        "--view",
        help="a daily demand view to read instead of sales, such as retail.vw_daily_demand",
    )
    add(dashboard, "results", "folder", options=[sales])
    for job in (
        add(run_all, "input", "folder", options=[rules]),
        add(nightly_start, "folder", options=[sales, rules]),
        add(nightly, "input", "corrections", "folder", options=[rules]),
    ):
        job.add_argument("--table", default="retail.sales")
    add(chart, "results", "store", "product", options=[sales, output])
    add(show_series, "data_dir", "store", "product", options=[output]).add_argument(
        "--results",
        help="the folder of a forecast run, to show the model's forecast instead of the planners'",
    )
    add(merge_forecasts, "forecasts", "folder", options=[output])
    add(train, "folder", options=[sales]).add_argument(
        "--cutoff", type=date.fromisoformat, required=True
    )
    add(score, "folder", options=[sales, output])
    add(refit, "corrections", "folder", options=[sales])
    add(show_table, "folder", options=[output])

    streams = add(stream, options=[sales])
    streams.add_argument(
        "job", choices=[*SIMPLE_STREAMS, "store-figures", "forecast-monitor"]
    )
    streams.add_argument("landing")
    streams.add_argument("folder")
    streams.add_argument(
        "--forecast-landing",
        help="for forecast-monitor: the folder in which forecasts land",
    )
    streams.add_argument(
        "--interval",
        help='keep running at this pace, such as "1 minute"; else end when caught up',
    )
    streams.add_argument("--files-per-batch", type=int)

    ready_made = add(query, options=[output])
    ready_made.formatter_class = argparse.RawDescriptionHelpFormatter
    ready_made.epilog = "\n".join(
        f"{name:<29}{run.__doc__}" for name, run in sorted(queries.by_name().items())
    )
    ready_made.add_argument(
        "name",
        choices=sorted(queries.by_name()),
        metavar="name",
        help="one of the queries below",
    )
    ready_made.add_argument("data_dir")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("shelfcast").setLevel(logging.INFO)
    args.command(start_session(f"shelfcast {args.command.__name__}"), args)
