"""Resolve command-line arguments to sources, sinks and queues."""

import argparse
import os
from dataclasses import dataclass

from pyspark.sql import SparkSession

from freshjoin.models import MODELS, SHOP, Model
from freshjoin.models.changes import QUEUE_NAME, QUEUE_SCHEMA
from freshjoin.plans.change_queue import ChangeQueue, DatabaseQueue, InPlaceQueue
from freshjoin.sources.catalog import CatalogDatabase, VersionedTable
from freshjoin.sources.database import Database
from freshjoin.sources.parquet import ParquetFolder, ParquetTable
from freshjoin.sources.tables import KeyedSink, Sink, TableSet
from freshjoin.warehouse import Warehouse

LOGIN_VARIABLES = {"user": "FRESHJOIN_JDBC_USER", "password": "FRESHJOIN_JDBC_PASSWORD"}
TARGET_LOGIN_VARIABLES = {
    "user": "FRESHJOIN_TARGET_USER",
    "password": "FRESHJOIN_TARGET_PASSWORD",
}
"""Environment variables for a `--target` whose credentials differ from the source's."""

_JDBC_PREFIX = "jdbc:"
_CATALOG_PREFIX = "catalog:"


@dataclass(frozen=True)
class Places:
    """Resolves the storage locations in `args`, defaulting to the warehouse."""

    spark: SparkSession
    args: argparse.Namespace

    @property
    def model(self) -> Model:
        return MODELS[self.args.model]

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.args.warehouse)

    def source(self, model: Model) -> TableSet:
        if self.args.source is None:
            return self.warehouse.replica(model)
        return self.store(self.args.source).tables(model)

    def target(self, model: Model) -> KeyedSink:
        """Return the model's wide table as a sink for jobs that overwrite its rows."""
        if self.args.target is None:
            return self.warehouse.joined(model)
        if self.args.target.startswith(_CATALOG_PREFIX):
            return self._catalog(self.args.target).editable(model.joined_name)
        return self.database(self.args.target).table(
            model.joined_name, model.joined_schema
        )

    def appended_lines(self) -> Sink:
        """Return the analytics table as a sink for the append-only order sync."""
        location = self.args.target
        if location is None:
            return self.warehouse.analytics()
        if location.startswith(_CATALOG_PREFIX):
            return self._catalog(location).table(SHOP.joined_name)
        return self.database(location).append_only(SHOP.joined_name, SHOP.joined_schema)

    def queue(self) -> ChangeQueue:
        location = self.args.events
        if location is None:
            return self.warehouse.queue()
        if location.startswith(_JDBC_PREFIX):
            return DatabaseQueue(
                self.database(location).table(QUEUE_NAME, QUEUE_SCHEMA)
            )
        if location.startswith(_CATALOG_PREFIX):
            events = self._catalog(location).table(QUEUE_NAME)
            is_editable = isinstance(events, VersionedTable)
            return (
                InPlaceQueue(events)
                if is_editable
                else self.warehouse.consumer_of(events)
            )
        return self.warehouse.consumer_of(
            ParquetTable(self.spark, location, QUEUE_SCHEMA)
        )

    def writes(self, model: Model) -> ParquetTable:
        return ParquetTable(self.spark, self.args.writes, model.write_schema)

    def store(self, location: str) -> Database | CatalogDatabase | ParquetFolder:
        """Return the JDBC database, catalog database or Parquet directory at `location`."""
        if location.startswith(_JDBC_PREFIX):
            return self.database(location)
        if location.startswith(_CATALOG_PREFIX):
            return self._catalog(location)
        return ParquetFolder(self.spark, location)

    def database(self, url: str) -> Database:
        if not url.startswith(_JDBC_PREFIX):
            raise SystemExit(
                f"a database must be named by a URL that starts with {_JDBC_PREFIX}"
            )
        env_vars = [*LOGIN_VARIABLES.items()]
        if url == getattr(self.args, "target", None):
            env_vars += TARGET_LOGIN_VARIABLES.items()
        credentials = {
            key: os.environ[name] for key, name in env_vars if name in os.environ
        }
        return Database(self.spark, url, credentials, dict(self.args.table_name))

    def _catalog(self, location: str) -> CatalogDatabase:
        return CatalogDatabase(self.spark, location.removeprefix(_CATALOG_PREFIX))
