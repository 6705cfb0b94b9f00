"""JDBC database configuration from session settings, plus an embedded database for local use.

The ``spark.usage_ledger.jdbc.*`` settings provide ``url`` and any Spark JDBC options, such as
``user`` and ``password``, so connection details are never hardcoded.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import urlparse

from pyspark.sql import SparkSession

from usage_ledger.session import is_single_node
from usage_ledger.sources.files import Folder
from usage_ledger.sources.tables import JdbcTable

SETTINGS_PREFIX = "spark.usage_ledger.jdbc."


@dataclass(frozen=True)
class DatabaseConfig:
    """Connection settings for a database, with accessors for the tables that jobs store in it."""

    url: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @property
    def events(self) -> JdbcTable:
        return JdbcTable(
            self.url,
            "inference_events",
            self.options,
            split_on="id",
            identity=("event_at", "id"),
        )

    @property
    def minute_windows(self) -> JdbcTable:
        return JdbcTable(
            self.url,
            "minute_cost_windows",
            self.options,
            identity=("window_start", "team", "model"),
        )


def has_database(spark: SparkSession) -> bool:
    return spark.conf.get(f"{SETTINGS_PREFIX}url", None) is not None


def get_configured_database(spark: SparkSession) -> DatabaseConfig:
    if not has_database(spark):
        raise RuntimeError(f"set {SETTINGS_PREFIX}url to the database's JDBC address")
    settings = spark.conf.getAll.items()
    options = {
        key.removeprefix(SETTINGS_PREFIX): value
        for key, value in settings
        if key.startswith(SETTINGS_PREFIX)
    }
    return DatabaseConfig(options.pop("url"), options)


def get_embedded_database(spark: SparkSession, path: str) -> DatabaseConfig:
    """Return the config for the embedded Derby database bundled with Spark, stored under ``path``.

    Derby runs in the driver process and opens no port, so executors in other processes can't
    connect to it. Use it for local runs and tests; on a cluster, use a database server.
    """
    folder = Folder(spark, path)
    if folder.scheme != "file" or not is_single_node(spark):
        raise RuntimeError(
            f"an embedded database serves one machine only; set {SETTINGS_PREFIX}url instead"
        )
    folder.create()
    local_path = urlparse(path).path
    system_properties = spark._jvm.java.lang.System.getProperties()
    system_properties.putIfAbsent("derby.stream.error.file", f"{local_path}/derby.log")
    # Disable predicate pushdown: Spark stores strings as CLOB, which Derby can't compare.
    options = {
        "pushDownPredicate": "false",
        "driver": "org.apache.derby.jdbc.EmbeddedDriver",
    }
    return DatabaseConfig(f"jdbc:derby:{local_path}/events;create=true", options)
