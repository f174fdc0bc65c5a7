"""Versioned Parquet tables with an atomic switch to each new version.

A table lives in one folder.  Each write goes to a fresh version folder, and
only after the data is completely written is one row appended to the version
log (``_versions``, one per store, or per table when used alone).  Readers use the newest logged version, so they
see either the old table or the complete new one.  A write that stops before
its log row is appended leaves a folder nobody reads; a rerun writes a new
folder and needs no cleanup.  Nothing is ever deleted here.

A keyed table also takes additions: a version that holds only new rows, which
replace older ones with the same key.  Reading such a version puts it together
with those before it, back to the last complete one; ``fold`` writes the result
as a complete version again.  So an upsert writes as much as it changes.

A version may be bucketed by a key column: its files are hash-bucketed the
way Spark buckets tables, and reading it registers an external bucketed table
in the session catalog, so a join or aggregation on that key reads it already
co-partitioned instead of shuffling it.

This is the replacement for a transactional table format: one writer per
table is assumed, which is how the batch jobs run.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

LOG_FOLDER = "_versions"
LOG_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), True),
        T.StructField("version", T.LongType(), False),
        T.StructField("path", T.StringType(), False),
        T.StructField("schema_json", T.StringType(), False),
        T.StructField("committed_at", T.TimestampType(), False),
        T.StructField("tag", T.StringType(), True),
        T.StructField("bucket_column", T.StringType(), True),
        T.StructField("num_buckets", T.IntegerType(), True),
        T.StructField("added_by", T.StringType(), True),
    ]
)
#: The column of an addition that holds its version number.
ADDED_COLUMN = "_added_in"


@dataclass(frozen=True)
class TableVersion:
    """One committed version of a table and where its data lives."""

    version: int
    path: str
    schema: T.StructType
    committed_at: datetime
    tag: str | None
    bucket_column: str | None = None
    num_buckets: int | None = None
    #: For an addition the key by which its rows replace older ones; None for a complete version.
    added_by: str | None = None


def _version(row: Row) -> TableVersion:
    return TableVersion(
        row["version"], row["path"], _schema_from_json(row["schema_json"]), row["committed_at"], row["tag"], row["bucket_column"], row["num_buckets"], row["added_by"]
    )


def _schema_from_json(text: str) -> T.StructType:
    return T.StructType.fromJson(json.loads(text))


def _column_ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


class VersionedTable:
    """One named table stored as a sequence of complete Parquet versions."""

    def __init__(self, spark: SparkSession, path: str, log_path: str | None = None, name: str | None = None):
        """A table in folder ``path``.  Its versions are logged in ``log_path``
        (shared by the tables of a store, each row naming its table) or, when
        not given, in the table's own ``_versions`` folder."""
        self.spark = spark
        self.path = path.rstrip("/")
        self.log_path = log_path or f"{self.path}/{LOG_FOLDER}"
        self.name = name

    def _log(self) -> DataFrame | None:
        try:
            log = self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)
        except AnalysisException:
            return None
        if self.name is None:
            return log
        return log.where(F.col("table_name") == self.name)

    def current(self) -> TableVersion | None:
        log = self._log()
        if log is None:
            return None
        rows = log.orderBy(F.desc("version")).limit(1).collect()
        if not rows:
            return None
        return _version(rows[0])

    def at(self, number: int) -> TableVersion:
        """The committed version with this number."""
        return _version(self._log().where(F.col("version") == number).first())

    def additions(self, version: TableVersion) -> tuple[TableVersion, list[TableVersion]]:
        """The complete version that ``version`` goes back to, and the additions since then, itself included."""
        if version.added_by is None:
            return version, []
        log = self._log().where(F.col("version") <= version.version)
        complete = log.where("added_by IS NULL").agg(F.max("version")).first()[0]
        first, *added = map(_version, log.where(F.col("version") >= complete).orderBy("version").collect())
        return first, added

    def has_tag(self, tag: str) -> bool:
        log = self._log()
        return log is not None and not log.where(F.col("tag") == tag).limit(1).isEmpty()

    def exists(self) -> bool:
        return self.current() is not None

    def read(self, version: TableVersion | None = None) -> DataFrame:
        """The given version, by default the newest committed one."""
        v = self.current() if version is None else version
        if v is None:
            raise FileNotFoundError(f"table at {self.path} has no committed version")
        complete, added = self.additions(v)
        if not added:
            return self._scan(v)
        # Rows without a key replace nothing and are never replaced, as an anti-join keeps them.
        key, columns = v.added_by, v.schema.names
        rows = self.spark.read.schema(T.StructType([*v.schema.fields, T.StructField(ADDED_COLUMN, T.LongType())])).parquet(*(a.path for a in added))
        newest = rows
        if len(added) > 1:
            last = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(ADDED_COLUMN).alias("last"))
            outdated = rows.select(key, ADDED_COLUMN).join(last, key).where(F.col(ADDED_COLUMN) < F.col("last")).select(key, ADDED_COLUMN)
            newest = rows.join(outdated, [key, ADDED_COLUMN], "left_anti")
        kept = self._scan(complete).join(rows.select(key), key, "left_anti")
        return kept.unionByName(newest.drop(ADDED_COLUMN), allowMissingColumns=True).select(*columns)

    def _scan(self, v: TableVersion) -> DataFrame:
        """The files of a complete version."""
        if v.bucket_column is None:
            return self.spark.read.schema(v.schema).parquet(v.path)
        name = "jobmarket_v_" + hashlib.sha1(v.path.encode()).hexdigest()[:20]
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({_column_ddl(v.schema)}) USING parquet "
            f"CLUSTERED BY (`{v.bucket_column}`) SORTED BY (`{v.bucket_column}`) INTO {v.num_buckets} BUCKETS "
            f"LOCATION '{v.path}'"
        )
        return self.spark.table(name)

    def adopt(self, path: str, tag: str | None = None) -> TableVersion:
        """Register existing Parquet data as the next version without copying it."""
        schema = self.spark.read.parquet(path).schema
        return self._commit(path, schema, tag)

    def _commit(self, data_path: str, schema: T.StructType, tag: str | None, version: int | None = None, **details) -> TableVersion:
        if version is None:
            version = self._next(None)
        new = TableVersion(version, data_path, schema, datetime.now(timezone.utc), tag, **details)
        log_versions(self.spark, self.log_path, [(self.name, new)])
        return new

    def _next(self, previous: TableVersion | None) -> int:
        previous = self.current() if previous is None else previous
        return 1 if previous is None else previous.version + 1

    def add(
        self, df: DataFrame, key: str, tag: str | None = None, before_commit: Callable[[str], None] | None = None, previous: TableVersion | None = None
    ) -> TableVersion:
        """Write ``df`` as an addition: its rows replace those with the same ``key``, all others stay.

        ``df`` must hold each key once.  The table must have a version.  The
        other arguments are those of ``write``.
        """
        previous = self.current() if previous is None else previous
        if previous is None:
            raise FileNotFoundError(f"table at {self.path} has no committed version to add to")
        version = previous.version + 1
        data_path = self._fresh_path(version)
        df.withColumn(ADDED_COLUMN, F.lit(version).cast("long")).write.mode("errorifexists").parquet(data_path)
        if before_commit is not None:
            before_commit(data_path)
        known = set(previous.schema.names)
        schema = T.StructType([*previous.schema.fields, *(f for f in df.schema.fields if f.name not in known)])
        return self._commit(data_path, schema, tag, version, added_by=key)

    def fold(self, buckets: tuple[str, int] | None = None) -> TableVersion:
        """Write the current content as a complete version, if additions are part of it."""
        current = self.current()
        if current is None:
            raise FileNotFoundError(f"table at {self.path} has no committed version")
        return current if current.added_by is None else self.write(self.read(current), previous=current, buckets=buckets)

    def _fresh_path(self, version: int) -> str:
        return f"{self.path}/v{version:010d}-{uuid.uuid4().hex[:12]}"

    def write(
        self,
        df: DataFrame,
        tag: str | None = None,
        before_commit: Callable[[str], None] | None = None,
        previous: TableVersion | None = None,
        buckets: tuple[str, int] | None = None,
    ) -> TableVersion:
        """Write ``df`` as the next version and switch readers to it.

        ``buckets`` = (column, count) writes the version hash-bucketed by that
        column.  ``before_commit`` runs after the data is written and before
        the switch; an exception there leaves the current version in place.
        ``previous`` is the current version when the caller already has it.
        """
        version = self._next(previous)
        data_path = self._write_files(df, version, buckets)
        if before_commit is not None:
            before_commit(data_path)
        column, count = buckets or (None, None)
        return self._commit(data_path, df.schema, tag, version, bucket_column=column, num_buckets=count)

    def _write_files(self, df: DataFrame, version: int, buckets: tuple[str, int] | None = None) -> str:
        data_path = self._fresh_path(version)
        if buckets is None:
            df.write.mode("errorifexists").parquet(data_path)
            return data_path
        column, count = buckets
        name = f"jobmarket_w_{uuid.uuid4().hex[:20]}"
        df.write.format("parquet").bucketBy(count, column).sortBy(column).option("path", data_path).mode("errorifexists").saveAsTable(name)
        # The catalog entry only carried the write; the files stay.
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        return data_path


def log_versions(spark: SparkSession, log_path: str, versions: list[tuple[str | None, TableVersion]]) -> None:
    """Switch readers to new versions of one or more tables (by name), all at once: they are logged in a single file."""
    rows = [(name, v.version, v.path, v.schema.json(), v.committed_at, v.tag, v.bucket_column, v.num_buckets, v.added_by) for name, v in versions]
    spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(log_path)


class TableStore:
    """A folder of named versioned tables (silver, gold, quarantine, ...)."""

    def __init__(self, spark: SparkSession, root: str):
        """Open the store at ``root``; its shared version log is created if missing
        (an empty append), so looking up a table never reads a missing path."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/{LOG_FOLDER}"
        spark.createDataFrame([], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.log_path)

    def table(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/{name}", self.log_path, name)

    def exists(self, name: str) -> bool:
        return self.table(name).exists()

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def write(self, name: str, df: DataFrame, **kwargs) -> TableVersion:
        return self.table(name).write(df, **kwargs)

    def write_together(self, tables: dict[str, DataFrame], tag: str | None = None) -> dict[str, TableVersion]:
        """Write new versions of several tables and switch readers to all of them in one step.

        A stop before the last one is complete leaves all tables as they were.
        """
        written = {}
        for name, df in tables.items():
            table = self.table(name)
            version = table._next(None)
            written[name] = TableVersion(version, table._write_files(df, version), df.schema, datetime.now(timezone.utc), tag)
        log_versions(self.spark, self.log_path, list(written.items()))
        return written
