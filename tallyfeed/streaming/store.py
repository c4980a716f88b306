"""A keyed table stored as Parquet: a base load plus one change set per batch.

A store goes through versions. A version has a base and, in
``version=V/changes/batch=N/``, what micro-batch N wrote; the current table is
the highest-``seq`` row per key over both. So a write costs only its batch and a
read costs one aggregation. Rewriting a batch folder replaces it, which makes a
replayed batch harmless.

``replace`` and ``compact`` write a new base first and then add one row to
``versions/``, which is what readers go by. Until that row is there, they see the
earlier version whole. Files of earlier versions are left for the store's owner
to remove. A store has one writer at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tallyfeed.operators.keyed import TABLE_COLUMNS, latest_by_key

TABLE_DDL = "program STRING, season INT, episode INT, rating INT, seq BIGINT"
VERSIONS_DDL = "version INT, base STRING"


def read_if_there(spark: SparkSession, path: str, ddl: str) -> DataFrame | None:
    """The Parquet table in ``path``, or None if there is no such folder."""
    try:
        return spark.read.schema(ddl).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


class KeyedStore:
    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def _current(self, spark: SparkSession) -> tuple[int, str | None]:
        """The current version and where its base lies; version 0 has none."""
        versions = read_if_there(spark, f"{self.path}/versions", VERSIONS_DDL)
        last = None if versions is None else versions.orderBy(F.desc("version")).first()
        return (0, None) if last is None else (last["version"], last["base"])

    def _changes(self, version: int) -> str:
        return f"{self.path}/version={version}/changes"

    def start_from(self, spark: SparkSession, base: str) -> None:
        """Begins a version whose base is an existing Parquet table with a keyed table's columns; nothing is copied."""
        version = self._current(spark)[0] + 1
        spark.createDataFrame([(version, base)], VERSIONS_DDL).coalesce(1).write.mode("append").parquet(f"{self.path}/versions")

    def write_base(self, table: DataFrame) -> None:
        """Full refresh with rows that already hold one row per key."""
        spark = table.sparkSession
        base = f"{self.path}/version={self._current(spark)[0] + 1}/base"
        table.select(*TABLE_COLUMNS).write.mode("overwrite").parquet(base)
        self.start_from(spark, base)

    def replace(self, rows: DataFrame) -> None:
        """Full refresh: the store holds exactly these rows, reduced per key."""
        self.write_base(latest_by_key(rows.select(*TABLE_COLUMNS)))

    def compact(self, spark: SparkSession, before_batch: int | None = None) -> None:
        """Merges base and changes into a base with one row per key; readers see no difference.

        Inside a stream, call it at the start of a batch with that batch's id, so
        that a failed try of the batch is left out and written again.
        """
        self.write_base(latest_by_key(self.rows(spark, before_batch)))

    def read_base(self, spark: SparkSession) -> DataFrame:
        """The rows of the current base as they are stored."""
        base = self._current(spark)[1]
        return spark.createDataFrame([], TABLE_DDL) if base is None else spark.read.schema(TABLE_DDL).parquet(base)

    def write_changes(self, rows: DataFrame, batch_id: int) -> None:
        """Writes one batch's rows, reduced per key; rewriting a batch replaces it."""
        reduced = latest_by_key(rows.select(*TABLE_COLUMNS))
        version = self._current(rows.sparkSession)[0]
        reduced.write.mode("overwrite").parquet(f"{self._changes(version)}/batch={batch_id}")

    def rows(self, spark: SparkSession, before_batch: int | None = None) -> DataFrame:
        """Every row of the current version; with ``before_batch``, only batches below it."""
        changes = read_if_there(spark, self._changes(self._current(spark)[0]), f"{TABLE_DDL}, batch INT")
        base = self.read_base(spark)
        if changes is None:
            return base
        if before_batch is not None:
            changes = changes.where(F.col("batch") < before_batch)
        return base.unionByName(changes.select(*TABLE_COLUMNS))

    def read(self, spark: SparkSession, before_batch: int | None = None) -> DataFrame:
        """The current table: one row per key."""
        return latest_by_key(self.rows(spark, before_batch))

    def register(self, spark: SparkSession, name: str) -> DataFrame:
        """Makes the current table readable by name in the session catalog."""
        self.read(spark).createOrReplaceTempView(name)
        return spark.table(name)
