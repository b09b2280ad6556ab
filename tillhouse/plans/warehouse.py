"""Read, build and publish warehouse tables by name."""

from collections.abc import Collection, Iterable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.bronze.ingest import BRONZE, as_raw_table, stored_documents
from tillhouse.clock import DEFAULT_AS_OF
from tillhouse.functions.dates import timestamp_ntz_literal
from tillhouse.gold.lines import prepare_lines
from tillhouse.ml.outcome import ModelOutcome
from tillhouse.ml.registry import (
    CLV_VERSIONS_TABLE,
    MODELS,
    REGISTERED_MODELS,
    REGISTRY_TABLE,
    build_registry_entry,
    add_scoring_metadata,
)
from tillhouse.operators.frames import union_all
from tillhouse.plans.catalog import DERIVED_TABLES, GOLD_TABLES
from tillhouse.session import map_concurrently
from tillhouse.sources.feeds import FEEDS, Feed
from tillhouse.sources.inputs import INPUT_SCHEMAS, read_input
from tillhouse.sources.scratch import HIGH_COMPRESSION_CODEC, materialize, materialized
from tillhouse.sources.store import Store

_FEED_BY_RAW_TABLE = {feed.raw_table: feed for feed in FEEDS.values()}
_ORDER_ITEMS_TABLE = "silver_order_items"


class Warehouse:
    """Reads a table from the store if it exists, and otherwise derives it from its inputs.

    Derived tables are lazy, so Spark prunes the columns and joins that a report does not need,
    down to the raw scans. Model tables are the exception: requesting one trains the model.
    Raw tables union the historical data in ``data_dir`` with records later ingested into Bronze.

    If ``with_history`` is false, raw tables contain only the Bronze records. If ``loaded_through``
    is set, they are cut off at that ingestion timestamp, and all downstream tables are derived
    from them instead of being read from the store.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        store: Store | None = None,
        as_of: datetime = DEFAULT_AS_OF,
        with_history: bool = True,
        loaded_through: datetime | None = None,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.as_of = as_of
        self._store = store
        self._with_history = with_history
        self._loaded_through = loaded_through
        self._tables: dict[str, DataFrame] = {}
        self._outcomes: dict[str, ModelOutcome] = {}

    @property
    def store(self) -> Store:
        """The store that tables are published to. Defaults to a temporary store."""
        self._store = self._store or Store.temporary(self.spark)
        return self._store

    def table(self, name: str) -> DataFrame:
        """Return a table, memoized on first access and updated when this instance publishes it."""
        if name not in self._tables:
            is_stored = self._is_stored(name)
            self._tables[name] = (
                self.store.read(name) if is_stored else self._build(name)
            )
        return self._tables[name]

    def tables(self, *names: str) -> list[DataFrame]:
        return [self.table(name) for name in names]

    def raw_tables(self) -> dict[str, DataFrame]:
        """Return the raw table for each feed, keyed by table name."""
        return {name: self.table(name) for name in _FEED_BY_RAW_TABLE}

    def publish(self, name: str) -> DataFrame:
        """Rebuild a table from its inputs, overwrite it in the store, and return it."""
        df = self._build(name)
        if name in DERIVED_TABLES:
            df = DERIVED_TABLES[name].arrange(df)
        self._tables[name] = self.store.overwrite(name, df)
        return self._tables[name]

    def publish_all(self, names: Iterable[str]) -> None:
        """Publish tables concurrently. They must not depend on each other."""
        map_concurrently(self.store.spark, self.publish, names)

    def publish_gold(self) -> None:
        """Publish all Gold tables, materializing their shared order lines once."""
        items, orders, reviews = self.tables(
            _ORDER_ITEMS_TABLE, "silver_orders", "silver_reviews"
        )
        with materialized(
            prepare_lines(items, orders, reviews), HIGH_COMPRESSION_CODEC
        ) as lines:
            self._tables[_ORDER_ITEMS_TABLE] = lines
            try:
                self.publish_all(GOLD_TABLES)
            finally:
                self._tables[_ORDER_ITEMS_TABLE] = items

    def keep(self, name: str, columns: Sequence[str] = ("*",)) -> None:
        """Materialize a derived table for reuse within a job, without publishing it.

        Pass only the required ``columns`` to avoid computing the others.
        """
        if not self._is_stored(name):
            self.substitute(name, self.table(name).select(*columns))

    def substitute(self, name: str, df: DataFrame) -> None:
        """Materialize ``df`` and use it in place of the named table. The store is unchanged."""
        self._tables[name] = materialize(df)

    def publish_models(self, names: Collection[str] = tuple(MODELS)) -> DataFrame:
        """Retrain the named tables' models, overwrite the tables, and log and return the runs."""
        self._outcomes.clear()
        self.publish_all(names)
        registered = [name for name in names if name in REGISTERED_MODELS]
        versioned = [name for name in names if name not in REGISTERED_MODELS]
        entries = []
        for log_table, models in (
            (REGISTRY_TABLE, registered),
            (CLV_VERSIONS_TABLE, versioned),
        ):
            if models:
                entries.append(
                    self.store.add_to_log(log_table, self._log_entries(models))
                )
                self._tables.pop(log_table, None)
        return union_all(entries)

    def _is_stored(self, name: str) -> bool:
        if self._loaded_through and name != BRONZE:
            return False
        return self._store is not None and self._store.exists(name)

    def _build(self, name: str) -> DataFrame:
        if name in DERIVED_TABLES:
            spec = DERIVED_TABLES[name]
            as_of_args = [self.as_of] if spec.needs_as_of else []
            return spec.build(*self.tables(*spec.inputs), *as_of_args)
        if name in MODELS:
            return add_scoring_metadata(self._outcome(name), self.as_of)
        if name == REGISTRY_TABLE:
            return self._log_entries(REGISTERED_MODELS)
        if name not in INPUT_SCHEMAS:
            raise KeyError(f"The warehouse has no table named {name}")
        df = read_input(self.spark, self.data_dir, name)
        return (
            self._raw(_FEED_BY_RAW_TABLE[name], df)
            if name in _FEED_BY_RAW_TABLE
            else df
        )

    def _raw(self, feed: Feed, history_df: DataFrame) -> DataFrame:
        df = history_df if self._with_history else history_df.limit(0)
        if self._is_stored(BRONZE):
            df = df.unionByName(as_raw_table(stored_documents(self.store), feed))
        if self._loaded_through:
            df = df.where(
                df["ingestion_timestamp"] <= timestamp_ntz_literal(self._loaded_through)
            )
        return df

    def _outcome(self, name: str) -> ModelOutcome:
        if name not in self._outcomes:
            self._outcomes[name] = MODELS[name].run(self.table(MODELS[name].features))
        return self._outcomes[name]

    def _log_entries(self, names: Iterable[str]) -> DataFrame:
        return union_all(
            build_registry_entry(name, self._outcome(name), self.as_of)
            for name in names
        )
