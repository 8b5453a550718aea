"""Run a plan from the command line: ``python -m riskframe <plan> <data_dir> [options]``."""

import argparse
import dataclasses
import inspect
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from typing import Any, get_args

from pyspark.sql import DataFrame

from riskframe.operators.gates import DataQualityError
from riskframe.plans.catalog import PLANS
from riskframe.runtime import build_session

Plan = Callable[..., DataFrame]


def main(argv: Sequence[str] | None = None, plans: Mapping[str, Plan] = PLANS) -> int:
    """Run a plan and return the exit code: 1 if a data quality check failed, otherwise 0."""
    args = vars(_build_parser(plans).parse_args(argv))
    plan = plans[args["plan"]]
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("riskframe").setLevel(logging.INFO)
    try:
        result = plan(build_session(), args["data_dir"], **_get_plan_kwargs(plan, args))
    except DataQualityError as error:
        print(error, file=sys.stderr)
        return 1
    if args["save_to"]:
        result.write.parquet(args["save_to"])
    else:
        result.show(args["show"], truncate=40)
    return 0


def _build_parser(plans: Mapping[str, Plan] = PLANS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per plan and one option per keyword argument."""
    parser = argparse.ArgumentParser(
        prog="riskframe", description="Run a job or report."
    )
    subparsers = parser.add_subparsers(dest="plan", required=True, metavar="plan")
    for name, plan in plans.items():
        description = inspect.getdoc(plan)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("data_dir", help="the folder with the input tables")
        subparser.add_argument(
            "--save-to", help="write the result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show", type=int, default=50, help="otherwise print this many rows"
        )
        for option in _get_plan_options(plan):
            default = option.default
            if dataclasses.is_dataclass(default):
                for field in dataclasses.fields(default):
                    _add_option(
                        subparser, field.name, field.type, getattr(default, field.name)
                    )
            else:
                _add_option(subparser, option.name, option.annotation, default)
    return parser


def _get_plan_options(plan: Plan) -> list[inspect.Parameter]:
    return list(inspect.signature(plan).parameters.values())[2:]


def _add_option(
    parser: argparse.ArgumentParser, name: str, kind: Any, default: Any
) -> None:
    flag = "--" + name.replace("_", "-")
    if kind is bool:
        parser.add_argument(flag, action="store_true")
    else:
        value_type = (get_args(kind) or [kind])[0]
        parser.add_argument(
            flag, type=value_type, default=default, help="default: %(default)s"
        )


def _get_plan_kwargs(plan: Plan, args: dict[str, Any]) -> dict[str, Any]:
    def get_option_value(option: inspect.Parameter) -> Any:
        if not dataclasses.is_dataclass(option.default):
            return args[option.name]
        fields = dataclasses.fields(option.default)
        return type(option.default)(
            **{field.name: args[field.name] for field in fields}
        )

    return {option.name: get_option_value(option) for option in _get_plan_options(plan)}


if __name__ == "__main__":
    sys.exit(main())
