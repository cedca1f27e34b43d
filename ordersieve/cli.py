"""Run the batch job, any other job, or the feed generator from the command line."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ordersieve.jobs import discover_jobs
from ordersieve.operators.alignment import SchemaDriftError
from ordersieve.orders import QUALITY_REPORT_PATH
from ordersieve.plans.etl import DEFAULT_PARTITIONS, Storage, run_etl
from ordersieve.plans.incremental import LateArrivingDataError
from ordersieve.plans.screening import QualityPolicy, QualityGateError
from ordersieve.session import build_session
from ordersieve.sources.sinks import overwrite
from ordersieve.sources.synthetic import FEED_SIZES, generate_orders, generate_products
from ordersieve.sources.tables import join_path

log = logging.getLogger("ordersieve")

PREVIEW_ROWS = 100

# Job parameters of these types are exposed as CLI options.
_OPTION_TYPES = {int: int, float: float, str: str, date | None: date.fromisoformat}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI and return the exit code: 0 on success, 1 if a quality or schema check fails, 2 for invalid input."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, job in sorted(discover_jobs().items()):
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        options.run(build_session(options.master, options.shuffle_partitions), options)
    except (QualityGateError, SchemaDriftError) as error:
        log.error("%s", error)
        return 1
    except (AnalysisException, LateArrivingDataError) as error:
        log.error(
            "%s", error.getMessage() if isinstance(error, AnalysisException) else error
        )
        return 2
    return 0


def _run_etl(spark: SparkSession, options: argparse.Namespace) -> None:
    _publish(
        spark.read.parquet(options.orders),
        spark.read.parquet(options.products),
        options,
    )


def _run_trial(spark: SparkSession, options: argparse.Namespace) -> None:
    _publish(
        _generate_orders_from_options(spark, options), generate_products(spark), options
    )


def _run_generate(spark: SparkSession, options: argparse.Namespace) -> None:
    overwrite(
        _generate_orders_from_options(spark, options),
        join_path(options.data_dir, "orders_raw.parquet"),
    ).printSchema()
    overwrite(generate_products(spark), join_path(options.data_dir, "products.parquet"))


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    job = discover_jobs()[options.job]
    job_kwargs = {
        name: value
        for name, value in vars(options).items()
        if name in inspect.signature(job).parameters
    }
    result_df = job(spark, **job_kwargs)
    if options.explain:
        result_df.explain("formatted")
    if options.result:
        result_df = overwrite(result_df, options.result)
    result_df.show(PREVIEW_ROWS, truncate=60)


def _publish(
    raw_orders_df: DataFrame, products_df: DataFrame, options: argparse.Namespace
) -> None:
    raw_orders_df.printSchema()
    revenue_df = run_etl(
        raw_orders_df,
        products_df,
        options.output,
        options.partitions,
        policy=options.policy,
        storage=options.storage,
        audit=options.audit,
        strict_schema=options.strict_schema,
        renames=dict(options.rename),
    )
    raw_orders_df.sparkSession.read.parquet(
        join_path(options.output, QUALITY_REPORT_PATH)
    ).show(truncate=False)
    revenue_df.orderBy("total_amount", ascending=False).show(
        PREVIEW_ROWS, truncate=False
    )


def _generate_orders_from_options(
    spark: SparkSession, options: argparse.Namespace
) -> DataFrame:
    return generate_orders(
        spark,
        options.size,
        skew=options.skew,
        drift=options.drift,
        defects=options.defects,
    )


def positive_number(text: str) -> int:
    if int(text) < 1:
        raise ValueError(text)
    return int(text)


def feed_size(text: str) -> int:
    return FEED_SIZES.get(text.lower()) or positive_number(text)


def rename_pair(text: str) -> tuple[str, str]:
    old_name, new_name = text.split("=")
    return old_name, new_name


def _build_parser() -> argparse.ArgumentParser:
    session_parser = _session_options()
    publish_parser = _publishing_options()
    generator_parser = _generator_options()
    parser = argparse.ArgumentParser(prog="ordersieve", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    etl_parser = subparsers.add_parser(
        "etl",
        parents=[session_parser, publish_parser],
        help="run the batch job on a stored feed",
    )
    etl_parser.add_argument(
        "--orders", required=True, help="Parquet path of the raw orders"
    )
    etl_parser.add_argument(
        "--products", required=True, help="Parquet path of the product lookup"
    )
    etl_parser.set_defaults(run=_run_etl)

    trial_parser = subparsers.add_parser(
        "trial",
        parents=[session_parser, publish_parser, generator_parser],
        help="run it on a made-up feed instead",
    )
    trial_parser.set_defaults(run=_run_trial)

    generate_parser = subparsers.add_parser(
        "generate",
        parents=[session_parser, generator_parser],
        help="store a made-up feed and its products",
    )
    generate_parser.add_argument("--data-dir", required=True)
    generate_parser.set_defaults(run=_run_generate)

    run_parser = subparsers.add_parser(
        "run", help="run one job over a folder of tables"
    )
    job_subparsers = run_parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        _add_job_options(
            job_subparsers.add_parser(
                name, parents=[session_parser], description=inspect.getdoc(job)
            ),
            job,
        )
    return parser


def _session_options() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--master", help="e.g. local[8]; by default whatever spark-submit sets"
    )
    parser.add_argument("--shuffle-partitions", type=positive_number)
    return parser


def _publishing_options() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument("--output", required=True, help="root of the four outputs")
    parser.add_argument(
        "--partitions",
        type=positive_number,
        default=DEFAULT_PARTITIONS,
        help="to regroup by product",
    )
    policy_group = parser.add_mutually_exclusive_group()
    policy_group.add_argument(
        "--policy",
        type=QualityPolicy,
        choices=QualityPolicy,
        default=QualityPolicy.QUARANTINE,
        help="for rows that fail",
    )
    policy_group.add_argument(
        "--fail-fast",
        dest="policy",
        action="store_const",
        const=QualityPolicy.FAIL_FAST,
        help="that policy",
    )
    parser.add_argument(
        "--storage",
        type=Storage,
        choices=Storage,
        default=Storage.NOWHERE,
        help="of reused orders",
    )
    parser.add_argument(
        "--audit",
        action="store_true",
        help="also store the feed, its drift and each row kept out",
    )
    parser.add_argument(
        "--strict-schema",
        action="store_true",
        help="reject a feed that isn't in the expected schema",
    )
    parser.add_argument(
        "--rename", type=rename_pair, action="append", default=[], metavar="OLD=NEW"
    )
    return parser


def _generator_options() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--size",
        type=feed_size,
        default="small",
        help=f"{', '.join(FEED_SIZES)} or a row count",
    )
    for flag, help_text in (
        ("skew", "one hot product"),
        ("drift", "an unexpected column"),
        ("defects", "bad values"),
    ):
        parser.add_argument(
            f"--{flag}",
            action=argparse.BooleanOptionalAction,
            default=True,
            help=help_text,
        )
    return parser


def _add_job_options(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    parser.add_argument(
        "--data-dir",
        required=True,
        help="folder of the input tables, each named <table>.parquet",
    )
    parser.add_argument(
        "--result", help="Parquet path at which to store the job's result"
    )
    parser.add_argument(
        "--explain", action="store_true", help="print the physical plan of the result"
    )
    for name, parameter in inspect.signature(job).parameters.items():
        if name == "output_root":
            parser.add_argument(
                "--output",
                dest=name,
                help="root of what the job stores; by default a working folder",
            )
        elif (
            parameter.annotation in _OPTION_TYPES
            and parameter.default is not parameter.empty
        ):
            flag = f"--{name.replace('_', '-')}"
            converter = _OPTION_TYPES[parameter.annotation]
            parser.add_argument(
                flag,
                type=converter,
                default=parameter.default,
                help="default: %(default)s",
            )
    parser.set_defaults(run=_run_job)
