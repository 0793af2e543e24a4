"""Shared CLI options and the command context that resolves them."""

import json
from argparse import Namespace
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from rowtide.functions.times import MINUTE_MS
from rowtide.lake import Lake
from rowtide.model import TableSpec
from rowtide.plans.data import ShopData
from rowtide.session import build_session
from rowtide.settings import ENV_VARS, Settings
from rowtide.shop import TABLES
from rowtide.sources.files import HadoopPath
from rowtide.sources.topics import KAFKA_SCHEME, Topic, open_feed, open_topic


class Option:
    """A command-line argument and its keyword arguments for ``add_argument``."""

    def __init__(self, name: str, **kwargs: Any) -> None:
        self.name, self.details = name, kwargs


class CommandGroup(list):
    """A list of related commands, stored as ``(handler, options)`` pairs."""

    def add(self, *options: Option) -> Callable:
        """Register a function as a command of the same name. Its docstring is the help text."""

        def register(handler: Callable) -> Callable:
            self.append((handler, options))
            return handler

        return register


def env_option(name: str, help_text: str) -> Option:
    """Build an option that falls back to an environment variable, then to a default."""
    fallback = f"${ENV_VARS[name]}, else {getattr(Settings, name)}"
    return Option(f"--{name}", help=f"{help_text} (default: {fallback})")


def option_with_default(name: str, default: int | str, help_text: str) -> Option:
    return Option(
        name,
        type=type(default),
        default=default,
        help=f"{help_text} (default: {default})",
    )


def duration_option(name: str, default: int, help_text: str) -> Option:
    """Build an option that takes minutes and stores milliseconds in ``<name>_ms``."""

    def span(text: str) -> int:
        return int(text) * MINUTE_MS

    kwargs = {"dest": f"{name}_ms", "metavar": "MINUTES", "default": str(default)}
    return Option(
        f"--{name}", type=span, help=f"{help_text} (default: {default})", **kwargs
    )


def timestamp_option(name: str, help_text: str, required: bool = False) -> Option:
    """Build an option that parses an ISO timestamp (UTC by default) into ``<name>_ms``."""

    def time(text: str) -> int:
        parsed = datetime.fromisoformat(text)
        return round(
            parsed.replace(tzinfo=parsed.tzinfo or timezone.utc).timestamp() * 1000
        )

    kwargs = {"dest": f"{name}_ms", "metavar": "ISO_TIME", "required": required}
    return Option(f"--{name}", type=time, help=help_text, **kwargs)


DATA = Option("--data", required=True, help="folder of snapshot, log and dump tables")
FEED = Option(
    "--feed", required=True, help="Parquet path, lines:path or kafka://brokers/topic"
)
LAKE = Option(
    "--lake", required=True, help="folder of the lake tables and the job's progress"
)
STATE = Option(
    "--state", required=True, help="folder in which the job keeps its progress"
)
OUTPUT = Option("--output", required=True, help="folder to write to")
TO = Option(
    "--to", help="a folder, or kafka://brokers (default: the brokers in $KAFKA_URL)"
)
TOPIC = env_option("topic", "name of the topic")
SCHEMAS = env_option("schemas", "comma-separated patterns of schemas")
TABLE_LIST = env_option("tables", "comma-separated patterns of schema.table")
TABLE = option_with_default("--table", "orders", "name of the table")
DESCRIBE = Option(
    "--describe", help="JSON file of table descriptions (default: the shop's tables)"
)
CONTINUOUS = Option(
    "--continuous", action="store_true", help="keep running; commit every minute"
)


@dataclass
class Invocation:
    """Arguments, settings and resources for a single command invocation."""

    args: Namespace
    settings: Settings

    @cached_property
    def spark(self) -> SparkSession:
        return SparkSession.getActiveSession() or build_session(
            f"rowtide {self.args.command}"
        )

    @cached_property
    def specs(self) -> list[TableSpec]:
        if path := getattr(self.args, "describe", None):
            entries = json.loads(HadoopPath(self.spark, path).read_text())
            return [TableSpec.from_dict(entry) for entry in entries]
        return list(TABLES)

    @property
    def spec(self) -> TableSpec:
        """The spec of the table selected by ``--table``."""
        specs_by_name = {spec.name: spec for spec in self.specs}
        if self.args.table not in specs_by_name:
            raise SystemExit(f"--table must be one of {', '.join(specs_by_name)}")
        return specs_by_name[self.args.table]

    @property
    def data(self) -> ShopData:
        return ShopData(self.spark, self.args.data, specs=self.specs)

    @property
    def lake(self) -> Lake:
        return Lake(self.spark, self.args.lake)

    @property
    def topic(self) -> Topic:
        address = self.args.to or KAFKA_SCHEME + self.settings.brokers
        return open_topic(address, self.settings.topic)

    def feed(self) -> DataFrame:
        return open_feed(self.args.feed, self.settings.topic).feed(self.spark)

    def feed_stream(self) -> DataFrame:
        return open_feed(self.args.feed, self.settings.topic).feed_stream(self.spark)
