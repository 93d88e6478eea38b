"""Input tables and business rules for one deployment."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from route_adherence.concurrency import run_concurrently
from route_adherence.operators import eligibility
from route_adherence.settings import Rules, get_setting
from route_adherence.sources import files
from route_adherence.sources.dated_table import has_pending_commit
from route_adherence.sources.readers import (
    SourceError,
    validate_schema,
    create_local_df,
    read_table,
    read_stored_schema,
)
from route_adherence.sources.schemas import SCHEMAS


def _table_property(name: str) -> cached_property[DataFrame]:
    return cached_property(lambda dataset: dataset.table(name))


class Dataset:
    """Lazily loads each input table with its declared schema.

    Tables are resolved in this order: the entry in ``frames``, the path set in the Spark property
    ``spark.route_adherence.table.<name>``, then ``<folder>/<name>.parquet``. Watched groups and chains
    configured in the rules override a stored ``watch_list``.
    """

    visits = _table_property("visits")
    area_map = _table_property("area_map")
    leader_phones = _table_property("leader_phones")
    holidays = _table_property("holidays")
    customer_groups = _table_property("customer_groups")
    customers = _table_property("customers")
    chains = _table_property("chains")
    watch_list = _table_property("watch_list")
    run_dates = _table_property("run_dates")
    date_ranges = _table_property("date_ranges")
    visit_changes = _table_property("visit_changes")
    send_queue = _table_property("send_queue")
    delivery_log = _table_property("delivery_log")

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        *,
        frames: Mapping[str, DataFrame] | None = None,
        rules: Rules | None = None,
    ) -> None:
        self.spark = spark
        self.rules = rules or Rules.from_session(spark)
        self._folder = folder
        self._frames = dict(frames or {})
        self._verified: set[str] = set()
        watch_list_rows = [(name, "group") for name in self.rules.watched_groups]
        watch_list_rows += [(name, "chain") for name in self.rules.watched_chains]
        if watch_list_rows:
            self._frames.setdefault(
                "watch_list",
                create_local_df(spark, watch_list_rows, SCHEMAS["watch_list"]),
            )

    def table(self, name: str) -> DataFrame:
        """Load a table and select its declared columns. Raise SourceError if the table is missing."""
        return self._open(name).selectExpr(*SCHEMAS[name].names)

    def verify(self, *names: str) -> None:
        """Raise SourceError unless each table exists, has no pending commit and matches its declared schema.

        Spark reads columns missing from a Parquet file as nulls, so jobs call this before publishing
        output. Enable ``spark.route_adherence.verifyInputs`` to verify every table on load.
        """
        if unverified := [name for name in names if name not in self._verified]:
            run_concurrently(
                self.spark, *[partial(self._check, name) for name in unverified]
            )
            self._verified.update(unverified)

    @cached_property
    def classified(self) -> DataFrame:
        """All visits, with the columns derived by ``eligibility.classify_visits``."""
        return eligibility.classify_visits(self._open("visits"), self.rules)

    @cached_property
    def eligible(self) -> DataFrame:
        """The classified visits that count towards adherence."""
        return eligibility.eligible(self.classified, self.holidays)

    def eligible_among(self, visits: DataFrame) -> DataFrame:
        """Apply the ``eligible`` logic to another visits DataFrame, such as corrections or a stream."""
        return eligibility.eligible(
            eligibility.classify_visits(visits, self.rules), self.holidays
        )

    def _check(self, name: str) -> None:
        if name in self._frames:
            validate_schema(name, self._frames[name].schema)
            return
        location = self._location(name)
        if has_pending_commit(self.spark, location):
            raise SourceError(
                f"table {name} is half changed; let the job that changes it finish, or rerun it"
            )
        validate_schema(name, read_stored_schema(self.spark, name, location))

    def _open(self, name: str) -> DataFrame:
        if get_setting(self.spark, "verifyInputs") == "true":
            self.verify(name)
        if name in self._frames:
            return self._frames[name]
        return read_table(self.spark, name, self._location(name))

    def _location(self, name: str) -> str:
        if configured_path := get_setting(self.spark, f"table.{name}"):
            return configured_path
        if self._folder is None:
            raise SourceError(f"no location is configured for table {name}")
        return files.join_path(self._folder, f"{name}.parquet")
