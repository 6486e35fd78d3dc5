"""CLI that exposes each job, report, model and stream as a subcommand of the same name."""

import argparse
import inspect
import logging
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from chargebook.models import (
    late_payment,
    member_value,
    payment_volume,
    promotions,
    unusual_charges,
)
from chargebook.plans import (
    backups,
    imports,
    layouts,
    maintenance,
    membership,
    posting,
    refresh,
    retries,
    statements,
)
from chargebook.reports import (
    audits,
    categories,
    estimates,
    geography,
    members,
    overview,
    payments,
    providers,
    receivables,
    trends,
)
from chargebook.session import build_session
from chargebook.streaming import calls, dimensions, exports, views

# Public functions in these modules that take `spark` as their first argument become commands.
_MODULES = (
    imports,
    backups,
    maintenance,
    layouts,
    membership,
    posting,
    retries,
    statements,
    refresh,
    overview,
    audits,
    members,
    receivables,
    providers,
    categories,
    geography,
    payments,
    trends,
    estimates,
    payment_volume,
    member_value,
    late_payment,
    promotions,
    unusual_charges,
    calls,
    views,
    exports,
    dimensions,
)

# These control deletion, renumbering and billing, so they are required even if they have a default.
_REQUIRED_PARAMS = {
    "max_charge_no",
    "region_nos",
    "new_numbers",
    "statement_date",
    "closing_date",
}


def _number_pairs(text: str) -> dict[int, int]:
    pairs = (pair.split("=") for pair in text.split(","))
    return {int(old): int(new) for old, new in pairs}


_ARGPARSE_KWARGS_BY_TYPE = {
    bool: {"action": "store_true"},
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    Sequence[int]: {"type": int, "nargs": "+"},
    Sequence[str]: {"nargs": "+"},
    Mapping[int, int]: {"type": _number_pairs, "metavar": "OLD=NEW,..."},
}


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    commands: Iterable[Callable] | None = None,
) -> None:
    """Run a command, then await its streaming query, or write or preview its report."""
    options = vars(_build_parser(commands or _discover_commands()).parse_args(argv))
    command = options.pop("command")
    report_dir = options.pop("report_dir", None)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("chargebook").setLevel(logging.INFO)
    result = command(spark or build_session(), **options)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif report_dir:
        result.write.parquet(report_dir)
    else:
        result.show(truncate=False)


def _discover_commands() -> Iterator[Callable]:
    for module in _MODULES:
        for name, func in vars(module).items():
            is_module_func = (
                inspect.isfunction(func) and func.__module__ == module.__name__
            )
            if (
                is_module_func
                and name[0] != "_"
                and "spark" in inspect.signature(func).parameters
            ):
                yield func


def _build_parser(commands: Iterable[Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="chargebook", description="Credit-card ledger jobs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in commands:
        description = inspect.getdoc(command)
        signature = inspect.signature(command)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            command.__name__, help=summary, description=description
        )
        subparser.set_defaults(command=command)
        for parameter in list(signature.parameters.values())[1:]:
            _add_option(subparser, parameter)
        if signature.return_annotation is not StreamingQuery:
            subparser.add_argument(
                "--report-dir", help="new folder for the whole report, as Parquet"
            )
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    if parameter.default is parameter.empty or parameter.name in _REQUIRED_PARAMS:
        option_kwargs = {"required": True}
    else:
        default = date.today() if parameter.name == "as_of" else parameter.default
        option_kwargs = {"default": default, "help": f"default: {default}"}
    type_kwargs = _ARGPARSE_KWARGS_BY_TYPE.get(parameter.annotation, {})
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}", **option_kwargs, **type_kwargs
    )
