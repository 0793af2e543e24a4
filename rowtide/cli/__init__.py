"""Command-line interface with one subcommand per job, listed by ``python -m rowtide --help``."""

import argparse
import inspect
import logging
import os
from collections.abc import Sequence

from rowtide.cli import history, live, publishing, reports, storage
from rowtide.cli.options import Invocation
from rowtide.settings import Settings

_COMMAND_MODULES = (publishing, storage, live, history, reports)
COMMANDS = [command for module in _COMMAND_MODULES for command in module.commands]


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "rowtide", description="Change data capture on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for action, options in COMMANDS:
        name = action.__name__.replace("_", "-")
        doc = inspect.getdoc(action)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(action=action)
        for option in options:
            subparser.add_argument(option.name, **option.details)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, reusing the active Spark session if there is one."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("rowtide").setLevel(logging.INFO)
    args.action(Invocation(args, Settings.resolve(vars(args), os.environ)))
