"""Load, check and analyse benefit payments from the command line."""

import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date
from decimal import Decimal, InvalidOperation

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from stipend import defaults, schema
from stipend.operators.integrity import require_key_integrity
from stipend.plans import (
    changes,
    counter_upkeep,
    exports,
    learning,
    loads,
    maintenance,
    publishing,
)
from stipend.plans.publishing import ReportParameters
from stipend.queries.catalog import QUERIES
from stipend.reports.load_summaries import table_row_counts
from stipend.reports.profiles import register_profile_function
from stipend.session import build_session
from stipend.sources.extract_files import (
    ENCODINGS,
    read_extract_files,
    read_staging,
    stream_extract_files,
)
from stipend.sources.tables import empty_table, read_table_stream, read_tables
from stipend.sources.warehouse import Warehouse, open_tables
from stipend.streaming import counters as stream_counters
from stipend.streaming import loads as stream_loads
from stipend.streaming import monitors

Command = Callable[[SparkSession, Namespace], DataFrame | None]

MAX_DISPLAY_ROWS = 100

LOAD_MODES = {
    "refresh": loads.load_star,
    "increment": loads.load_increment,
    "merge": loads.merge_republished_extract,
    "by-month": loads.load_by_month,
}

PREDICTIONS = {
    "exits": (learning.predict_exit, learning.EXIT_QUALITY),
    "forecast": (learning.forecast_beneficiaries, learning.FORECAST_ERRORS),
}

PAYMENT_STREAMS = {
    "append": stream_loads.stream_checked_append,
    "counter": stream_counters.stream_live_counter,
    "beneficiaries": stream_counters.stream_beneficiary_counts,
    "dependency": stream_counters.stream_continuous_dependency,
    "totals": monitors.stream_monthly_totals,
    "alerts": monitors.stream_outlier_alerts,
}


def _read_parquet_or_empty(
    spark: SparkSession, path: str | None, table: str
) -> DataFrame:
    """Parquet at `path` with the declared schema of `table`; no rows without a path."""
    columns = schema.TABLES[table]
    return (
        spark.read.schema(columns).parquet(path)
        if path
        else empty_table(spark, columns)
    )


def _file_options(args: Namespace) -> dict:
    return {
        "delimiter": args.delimiter,
        "encoding": args.encoding,
        "header": args.header,
    }


def _batch_limit_options(args: Namespace) -> dict[str, str]:
    return {"maxBytesPerTrigger": args.batch_size} if args.batch_size else {}


def _read_extract(warehouse: Warehouse, args: Namespace) -> DataFrame:
    if not args.extract:
        return warehouse.read(loads.STAGING_TABLE)
    if args.format in ("csv", "text"):
        return read_extract_files(warehouse.spark, args.extract, **_file_options(args))
    return read_staging(
        warehouse.spark, args.extract, args.format, encoding=args.encoding
    )


def _read_incoming(spark: SparkSession, args: Namespace) -> list[DataFrame]:
    return [
        _read_parquet_or_empty(spark, args.persons, "new_persons"),
        _read_parquet_or_empty(spark, args.payments, "new_payments"),
    ]


def _report_parameters(args: Namespace) -> ReportParameters:
    return ReportParameters(
        *(getattr(args, field.name) for field in fields(ReportParameters))
    )


def attach(spark: SparkSession, args: Namespace) -> None:
    """Start a warehouse from three plain Parquet tables, without copying them."""
    Warehouse(spark, args.warehouse).attach(args.folder, *schema.STAR_TABLES)


def stage(spark: SparkSession, args: Namespace) -> DataFrame:
    """Import delivered files into the staging table, setting malformed lines aside."""
    warehouse = Warehouse(spark, args.warehouse)
    before = warehouse.pinned()
    loads.import_extract_files(warehouse, args.folder, **_file_options(args))
    return table_row_counts(warehouse.since(before))


def load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load an extract into the three tables, and show how many rows were written to each."""
    warehouse = Warehouse(spark, args.warehouse)
    before = warehouse.pinned()
    extract = _read_extract(warehouse, args)
    options = {"date_format": args.date_format, "strict": args.strict}
    if args.mode == "by-month":
        if not args.name:
            raise ValueError(
                "a load by month needs a --name, under which it can be resumed"
            )
        options["name"] = args.name
    LOAD_MODES[args.mode](warehouse, extract, **options)
    return table_row_counts(warehouse.since(before))


def load_sound_months(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load only those payroll months of an extract that have no invalid row."""
    warehouse = Warehouse(spark, args.warehouse)
    extract = _read_extract(warehouse, args)
    return loads.load_months_strict(warehouse, extract, date_format=args.date_format)


def reports(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the twelve standard reports."""
    parameters = _report_parameters(args)
    published = publishing.publish_reports(
        spark, args.warehouse, args.output, parameters
    )
    return publishing.control_totals(published)


def report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show one of the twelve standard reports."""
    tables = open_tables(spark, args.warehouse)
    return publishing.standard_reports(tables, _report_parameters(args))[args.name]()


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a ready-made query on a folder of plain tables, which it leaves as they are."""
    return QUERIES[args.name](spark, args.folder)


def files_to_reports(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load delivered files and publish the twelve standard reports, in one go."""
    published = publishing.files_to_reports(
        spark,
        args.folder,
        args.output,
        _report_parameters(args),
        date_format=args.date_format,
        **_file_options(args),
    )
    return publishing.control_totals(published)


def files_to_counter(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load delivered files, add the counter, and show it before and after some inserts."""
    return counter_upkeep.run_counter_pipeline(
        spark,
        args.folder,
        args.warehouse,
        *_read_incoming(spark, args),
        date_format=args.date_format,
        **_file_options(args),
    )


def export(spark: SparkSession, args: Namespace) -> None:
    """Deliver the tables as monthly extract files, and print the folder that holds them."""
    print(exports.export_extract_files(open_tables(spark, args.warehouse), args.output))


def maintain(spark: SparkSession, args: Namespace) -> DataFrame:
    """Work off a folder of corrections, inserts, key changes and deletes."""
    inputs = dict(
        zip(
            maintenance.INPUT_TABLES,
            read_tables(spark, args.folder, *maintenance.INPUT_TABLES),
        )
    )
    return maintenance.maintenance_cycle(Warehouse(spark, args.warehouse), inputs)


def merge_persons(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fold persons who are linked by id changes, or by tax id and name, into one."""
    links = _read_parquet_or_empty(spark, args.changes, "person_id_changes")
    return changes.merge_linked_persons(Warehouse(spark, args.warehouse), links)


def insert(spark: SparkSession, args: Namespace) -> DataFrame:
    """Insert typed persons and payments, quarantining rows that break a rule."""
    warehouse = Warehouse(spark, args.warehouse)
    outcomes = changes.append_rows(
        warehouse, *_read_incoming(spark, args), strict=args.strict
    )
    return outcomes.groupBy("target", "outcome").count()


def delete(spark: SparkSession, args: Namespace) -> DataFrame:
    """Delete persons or municipalities that have no payments."""
    warehouse = Warehouse(spark, args.warehouse)
    requests = spark.read.parquet(args.requests)
    outcomes = changes.delete_restrict(
        warehouse, args.table, requests, strict=args.strict
    )
    return outcomes.groupBy("outcome").count()


def renumber(spark: SparkSession, args: Namespace) -> DataFrame:
    """Change ids of persons or municipalities, in their payments too."""
    warehouse = Warehouse(spark, args.warehouse)
    requests = spark.read.parquet(args.requests)
    outcomes = changes.update_cascade(
        warehouse, args.table, requests, strict=args.strict
    )
    return outcomes.groupBy("outcome").count()


def check_keys(spark: SparkSession, args: Namespace) -> None:
    """Fail unless the three primary keys and both foreign keys hold."""
    require_key_integrity(
        *map(open_tables(spark, args.warehouse).read, schema.STAR_TABLES)
    )


def add_counter(spark: SparkSession, args: Namespace) -> None:
    """Add the beneficiary counter, backfill it and keep it current from now on."""
    counter_upkeep.add_counter(Warehouse(spark, args.warehouse), keep_current=True)


def repair_counter(spark: SparkSession, args: Namespace) -> DataFrame:
    """Recount the beneficiary counter and show where it was wrong."""
    return counter_upkeep.repair_counter(Warehouse(spark, args.warehouse))


def learn(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fit a model and publish its results. Shows their summary if there is one."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.model == "anomalies":
        return learning.score_anomalies(warehouse).orderBy(
            "anomaly_score", ascending=False
        )
    if args.model == "clusters":
        learning.cluster_municipalities(warehouse, args.month.year)
        return warehouse.read(learning.CLUSTER_PROFILES)
    predict, quality = PREDICTIONS[args.model]
    predictions = predict(warehouse, args.month)
    return warehouse.read(quality) if quality in warehouse.tables else predictions


def stream_files(spark: SparkSession, args: Namespace) -> None:
    """Load extract files as they arrive."""
    extract = stream_extract_files(
        spark, args.inbox, **_file_options(args), **_batch_limit_options(args)
    )
    stream_loads.stream_load_star(
        Warehouse(spark, args.warehouse),
        extract,
        date_format=args.date_format,
        interval=args.interval,
    ).awaitTermination()


def stream_payments(spark: SparkSession, args: Namespace) -> None:
    """Store, count or watch typed payments as they arrive."""
    warehouse = Warehouse(spark, args.warehouse)
    payments = read_table_stream(
        spark, args.inbox, "new_payments", **_batch_limit_options(args)
    )
    PAYMENT_STREAMS[args.job](
        warehouse, payments, interval=args.interval
    ).awaitTermination()


def stream_new_persons(spark: SparkSession, args: Namespace) -> None:
    """Count newly registered persons where their first payment arrives."""
    stream_counters.stream_new_person_counts(
        Warehouse(spark, args.warehouse),
        read_table_stream(
            spark, args.registrations, "new_persons", **_batch_limit_options(args)
        ),
        read_table_stream(
            spark, args.inbox, "new_payments", **_batch_limit_options(args)
        ),
        interval=args.interval,
    ).awaitTermination()


def sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run Spark SQL on the tables and on the table function municipality_profile(id, year)."""
    tables = open_tables(spark, args.warehouse)
    for name in tables.tables:
        tables.read(name).createOrReplaceTempView(name)
    if "payments" in tables.tables:
        register_profile_function(
            tables.read("payments"), tables.read("municipalities")
        )
    return spark.sql(args.statement)


def compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite a table as one part, and list the folders that are no longer in use."""
    warehouse = Warehouse(spark, args.warehouse)
    loads.compact(warehouse, args.table)
    print(*warehouse.unused_parts(), sep="\n")


def _number(text: str) -> Decimal:
    try:
        return Decimal(text)
    except InvalidOperation:
        raise ArgumentTypeError(f"not a number: {text!r}") from None


def _add_file_options(parser: ArgumentParser) -> None:
    parser.add_argument("--delimiter", default=";")
    parser.add_argument(
        "--encoding", default=ENCODINGS[0], type=str.upper, choices=ENCODINGS
    )
    names = {"nargs": len(schema.STAGING), "default": (), "metavar": "NAME"}
    parser.add_argument("--header", help="the publisher's names of the fields", **names)


def _add_offered(parser: ArgumentParser) -> None:
    parser.add_argument("--persons", help="Parquet path")
    parser.add_argument("--payments", help="Parquet path")


def _add_date_format(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--date-format", help="Spark pattern of the months, if not yyyy-M-d"
    )


def _add_warehouse(parser: ArgumentParser) -> None:
    parser.add_argument("warehouse", help="folder of the tables")


def _add_extract(parser: ArgumentParser) -> None:
    parser.add_argument(
        "extract", nargs="?", help="folder of files; default: the staging table"
    )
    parser.add_argument(
        "--format", default="csv", type=str.lower, help="or another, like parquet"
    )
    _add_file_options(parser)
    _add_date_format(parser)


def _add_strict(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--strict", action="store_true", help="change nothing if a row is refused"
    )


def _add_requests(parser: ArgumentParser) -> None:
    parser.add_argument("table", choices=["persons", "municipalities"])
    parser.add_argument("requests", help="Parquet path")


def _add_inbox(parser: ArgumentParser) -> None:
    parser.add_argument("inbox", help="folder in which files arrive")
    parser.add_argument(
        "--interval", help='such as "5 minutes"; default: catch up and stop'
    )
    parser.add_argument(
        "--batch-size", help="most bytes of files in one batch; default: no limit"
    )


def _add_report_parameters(parser: ArgumentParser) -> None:
    converters = {date: date.fromisoformat, Decimal: _number, str: str}
    for field in fields(ReportParameters):
        if isinstance(field.default, tuple):
            how = {"nargs": "*"}
        else:
            how = {"type": converters.get(field.type, int)}
        option = f"--{field.name.replace('_', '-')}"
        parser.add_argument(
            option, default=field.default, help="default: %(default)s", **how
        )


def build_parser() -> ArgumentParser:
    """One subcommand for each command function above, named and described by it."""
    parser = ArgumentParser(prog="stipend", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Command, *option_groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        if command.__annotations__["return"] is DataFrame:
            purpose = "new folder for the whole result as Parquet, instead of showing its start"
            subparser.add_argument(
                "--output", dest="result_folder", metavar="FOLDER", help=purpose
            )
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    whole_flow = add(
        files_to_reports, _add_file_options, _add_date_format, _add_report_parameters
    )
    whole_flow.add_argument("folder", help="folder of delivered files")
    whole_flow.add_argument("output", help="gets the subfolders tables and reports")
    add(attach, _add_warehouse).add_argument("folder", help="holds <table>.parquet")
    add(stage, _add_warehouse, _add_file_options).add_argument("folder")
    loading = add(load, _add_warehouse, _add_extract, _add_strict)
    loading.add_argument("--mode", choices=LOAD_MODES, required=True)
    loading.add_argument(
        "--name", help="required by-month, which skips months done under it"
    )
    add(load_sound_months, _add_warehouse, _add_extract)
    add(reports, _add_warehouse, _add_report_parameters).add_argument("output")
    one_report = add(report, _add_warehouse, _add_report_parameters)
    one_report.add_argument("name", choices=publishing.CONTROL_COLUMNS)
    ready_made = add(query)
    ready_made.add_argument("folder", help="holds <table>.parquet")
    ready_made.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of %(choices)s"
    )
    counting = add(
        files_to_counter,
        _add_warehouse,
        _add_offered,
        _add_file_options,
        _add_date_format,
    )
    counting.add_argument("folder", help="folder of delivered files")
    add(export, _add_warehouse).add_argument("output")
    add(maintain, _add_warehouse).add_argument("folder", help="holds <input>.parquet")
    add(merge_persons, _add_warehouse).add_argument("--changes", help="Parquet path")
    add(insert, _add_warehouse, _add_offered, _add_strict)
    add(delete, _add_warehouse, _add_requests, _add_strict)
    add(renumber, _add_warehouse, _add_requests, _add_strict)
    add(check_keys, _add_warehouse)
    add(add_counter, _add_warehouse)
    add(repair_counter, _add_warehouse)
    fitting = add(learn, _add_warehouse)
    fitting.add_argument("model", choices=[*PREDICTIONS, "clusters", "anomalies"])
    fitting.add_argument(
        "--month", type=date.fromisoformat, default=defaults.LAST_MONTH
    )
    add(stream_files, _add_warehouse, _add_inbox, _add_file_options, _add_date_format)
    add(stream_payments, _add_warehouse, _add_inbox).add_argument(
        "job", choices=PAYMENT_STREAMS
    )
    add(stream_new_persons, _add_warehouse, _add_inbox).add_argument("registrations")
    add(sql, _add_warehouse).add_argument("statement")
    add(compact, _add_warehouse).add_argument("table")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if it is refused, for its input or by a rule."""
    args = build_parser().parse_args(argv)
    try:
        result = args.command(build_session(), args)
        if result is not None and args.result_folder:
            result.write.parquet(args.result_folder)
        elif result is not None:
            result.show(MAX_DISPLAY_ROWS, truncate=False)
    except (AnalysisException, FileExistsError, LookupError, ValueError) as refusal:
        print(f"refused: {refusal}", file=sys.stderr)
        return 1
    return 0
