"""The settings of a deployment, read from a TOML file; ``settings.example.toml`` shows them all."""

from __future__ import annotations

import os
import pkgutil
import tomllib
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from emotally.errors import SettingsError
from emotally.operators.counts import COUNT_TABLES, CountTables
from emotally.operators.emote_sets import GLOBAL_SET
from emotally.operators.roster import ROSTER_SIZE
from emotally.sources.brokers import (
    CHAT_TOPIC,
    Broker,
    FolderBroker,
    KafkaBroker,
    Start,
    parse_start,
)
from emotally.storage.scratch import create_scratch_dir
from emotally.storage.sinks import ConnectorSink, FileSink, Sink, cassandra_sink
from emotally.streaming.gate import MAX_WAIT_SECONDS
from emotally.streaming.roster import REFRESH_INTERVAL

SETTINGS_FILE = "spark.emotally.settings"
DICTIONARIES = ("sets", "catalog")

_BROKERS = {"folder": FolderBroker, "kafka": KafkaBroker}
_SINKS = {"files": FileSink, "cassandra": cassandra_sink, "connector": ConnectorSink}


@dataclass(frozen=True)
class Settings:
    """Job configuration: state directory, connections and runtime options."""

    state: str
    broker: Broker
    sink: Sink
    archive: str | None = None
    logs: str | None = None
    log_format: str = "json"
    topic: str = CHAT_TOPIC
    start: Start = "earliest"
    interval: int = 1
    roster_size: int = ROSTER_SIZE
    refresh: int = REFRESH_INTERVAL
    patience: int = MAX_WAIT_SECONDS
    window: int | None = None
    tracked_only: bool = False
    daemon: str | None = None
    dictionary: str = "sets"
    emote_sets: tuple[str, ...] | None = (GLOBAL_SET,)
    tables: CountTables = COUNT_TABLES

    @classmethod
    def load(cls, path: str) -> Settings:
        """Load settings from a TOML file."""
        try:
            with open(path, "rb") as file:
                return cls.of(tomllib.load(file))
        except (OSError, tomllib.TOMLDecodeError) as error:
            raise SettingsError(
                f"Cannot read the settings in {path}: {error}"
            ) from error

    @classmethod
    def of(cls, config: Mapping[str, Any]) -> Settings:
        """Validate ``config`` and build settings. The broker and sink default to paths under ``state``."""
        config = _resolve_env_vars(config)
        if "state" not in config:
            raise SettingsError("The settings must name a 'state' folder.")
        broker_config = config.get(
            "broker", {"kind": "folder", "path": f"{config['state']}/records"}
        )
        sink_config = config.get(
            "sink", {"kind": "files", "root": f"{config['state']}/tables"}
        )
        config["broker"] = _build_by_kind("broker", _BROKERS, broker_config)
        config["sink"] = _build_by_kind(
            "sink", _SINKS, _resolve_delete_hook(sink_config)
        )
        config["start"] = parse_start(config.get("start", "earliest"))
        config["tables"] = _build("tables", CountTables, config.get("tables", {}))
        config["emote_sets"] = _parse_set_ids(config.get("emote_sets", [GLOBAL_SET]))
        if config.get("dictionary", "sets") not in DICTIONARIES:
            raise SettingsError(
                f"The dictionary is one of {DICTIONARIES}, not {config['dictionary']!r}."
            )
        return _build("settings", cls, config)

    @classmethod
    def of_session(cls, spark: SparkSession) -> Settings:
        """Load the file set in ``spark.emotally.settings``, or use defaults with a scratch directory."""
        path = spark.conf.get(SETTINGS_FILE, None)
        return (
            cls.load(path)
            if path
            else cls.of({"state": create_scratch_dir(spark, "service")})
        )


def _resolve_env_vars(value: Any) -> Any:
    """Recursively replace each ``{env = "NAME"}`` with the value of that environment variable."""
    if not isinstance(value, Mapping):
        return value
    if list(value) != ["env"]:
        return {
            key: _resolve_env_vars(nested_value) for key, nested_value in value.items()
        }
    if value["env"] not in os.environ:
        raise SettingsError(f"The environment variable {value['env']} is not set.")
    return os.environ[value["env"]]


def _parse_set_ids(set_ids: Any) -> tuple[str, ...] | None:
    """Return the emote set IDs as strings, or None for ``all``."""
    if set_ids == "all":
        return None
    if not set_ids or not isinstance(set_ids, list):
        raise SettingsError(
            f"The emote_sets must be 'all' or a list of set ids, not {set_ids!r}."
        )
    return tuple(map(str, set_ids))


def _resolve_delete_hook(config: Mapping[str, Any]) -> Mapping[str, Any]:
    """Resolve the sink's optional ``delete`` setting from ``module:function`` to a callable."""
    try:
        return (
            {**config, "delete": pkgutil.resolve_name(config["delete"])}
            if "delete" in config
            else config
        )
    except (AttributeError, ImportError, ValueError) as error:
        raise SettingsError(
            f"Cannot find the sink's delete function {config['delete']!r}."
        ) from error


def _build_by_kind(
    section: str, factories: Mapping[str, Callable], config: Mapping[str, Any]
) -> Any:
    kwargs = dict(config)
    kind = kwargs.pop("kind", None)
    if kind not in factories:
        raise SettingsError(
            f"The {section}'s kind must be one of {sorted(factories)}, not {kind!r}."
        )
    return _build(section, factories[kind], kwargs)


def _build(section: str, factory: Callable, kwargs: Mapping[str, Any]) -> Any:
    try:
        return factory(**kwargs)
    except TypeError as error:
        raise SettingsError(
            f"Unknown or missing key in the {section}: {error}"
        ) from error
