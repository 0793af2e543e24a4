"""PostgreSQL source and Kafka sink settings."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, fields

# Maps each setting to its environment variable.
ENV_VARS = {
    "host": "POSTGRES_HOST",
    "port": "POSTGRES_PORT",
    "database": "POSTGRES_DB",
    "schemas": "POSTGRES_SCHEMA",
    "user": "POSTGRES_USER",
    "password": "POSTGRES_PASSWORD",
    "tables": "POSTGRES_TABLES",
    "brokers": "KAFKA_URL",
    "topic": "KAFKA_TOPIC",
    "group": "KAFKA_GROUP",
}


@dataclass(frozen=True)
class Settings:
    """Settings for the publishing jobs. Empty or ``None`` values fall back to their defaults.

    ``schemas`` and ``tables`` are comma-separated regular expressions; see
    :mod:`rowtide.functions.names`. Credentials have no default.
    """

    host: str = "postgres"
    port: str = "5432"
    database: str = "postgres"
    schemas: str = "public"
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    tables: str = "public.customers,public.orders,public.order_items"
    brokers: str = "kafka:9092"
    topic: str = "postgresql_cdc"
    group: str = "monitor_group"

    def __post_init__(self) -> None:
        for setting in fields(self):
            if not getattr(self, setting.name):
                object.__setattr__(self, setting.name, setting.default)

    @classmethod
    def resolve(
        cls, overrides: Mapping[str, str | None], environment: Mapping[str, str]
    ) -> Settings:
        """Resolve settings in order of precedence: ``overrides``, environment, defaults."""
        return cls(
            **{
                name: overrides.get(name) or environment.get(env_var)
                for name, env_var in ENV_VARS.items()
            }
        )
