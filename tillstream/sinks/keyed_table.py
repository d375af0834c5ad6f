"""Keyed tables written by upsert.

A keyed table has a primary key; writing a frame of rows inserts new keys and
overwrites the other columns of existing keys.  Totals tables receive absolute
totals, never increments, so writing the same batch twice leaves them unchanged.

Rows may carry a *version* (for transactions: the arrival position of the record
they come from).  A row then replaces a stored row only when its version is larger
or the stored row has none, so the table does not depend on the order in which
batches arrive, and a replayed batch is a no-op.

Two stores implement the same interface:

``JdbcKeyedTable``     a relational database (PostgreSQL dialect): the batch is
                       written to a staging table by Spark's JDBC writer from the
                       executors, then one ``INSERT ... ON CONFLICT`` statement
                       merges it, with retries.
``SnapshotKeyedTable`` Parquet files in a folder, where no database is at hand: each
                       write adds only the batch's rows, reading takes the newest row
                       of every key, and now and then all are merged into a snapshot.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstream.schema import TableDef
from tillstream.sinks import files

# Settings of the relational writes: rows per JDBC batch and attempts per statement.
JDBC_BATCH_SIZE = 1000
JDBC_RETRIES = 5


class KeyedTable:
    """Interface of a keyed table."""

    table: TableDef
    version: tuple[str, ...]

    def create_if_absent(self, initial: DataFrame | None = None) -> bool:
        """Create the table with its primary key unless it exists; True when created.

        ``initial`` rows are stored in the same commit, so a stop never leaves the new
        table without them.
        """
        raise NotImplementedError

    def upsert(self, rows: DataFrame, batch_id: str | None = None) -> None:
        """Insert or overwrite ``rows``, which hold at most one row per key."""
        raise NotImplementedError

    def applied(self, batch_id: str) -> bool:
        """Whether the upsert of the micro-batch named ``batch_id`` is already committed.

        The name holds the id of the streaming query, so that a query with a new
        checkpoint, which numbers its batches from 0 again, never matches an older one.
        """
        raise NotImplementedError

    def read(self) -> DataFrame:
        raise NotImplementedError


class SnapshotKeyedTable(KeyedTable):
    """A keyed table kept as committed Parquet folders under ``path``.

    A folder ``v=<n>`` is a snapshot of the whole table, ``d=<n>`` the rows of one upsert.
    The table is the newest snapshot with the upserts after it, so an upsert costs as much
    as its batch.  After ``merge_after`` upserts a new snapshot is written.  A folder counts
    once its commit marker is there.  Its name also holds the name of the micro-batch, so a
    replayed batch is skipped.  Older folders stay, for readers that still use them.
    """

    NUMBER = "commit_number"

    def __init__(self, spark: SparkSession, path: str, table: TableDef, version: tuple[str, ...] = (), merge_after: int = 32):
        self.spark = spark
        self.path = path.rstrip("/")
        self.table = table
        self.version = version
        self.merge_after = merge_after

    def _commits(self) -> list[tuple[int, str]]:
        """Number and name of every committed folder, oldest first."""
        committed = files.glob_parents(self.spark, f"{self.path}/[vd]=*/_SUCCESS")
        return sorted((int(name[2:].split("-")[0]), name) for name in committed)

    def _stored_schema(self) -> T.StructType:
        fields = list(self.table.schema.fields)
        fields += [T.StructField(v, T.LongType() if v != "record_timestamp" else T.TimestampType()) for v in self.version]
        return T.StructType(fields)

    def _parts(self) -> tuple[DataFrame | None, DataFrame | None]:
        """The newest snapshot, and the rows of the upserts after it with their commit numbers."""
        commits = self._commits()
        last = max((n for n, name in commits if name.startswith("v=")), default=-1)
        schema = T.StructType([*self._stored_schema().fields, T.StructField(self.NUMBER, T.LongType())])
        reader = self.spark.read.schema(schema)
        snapshot = [f"{self.path}/{name}" for n, name in commits if n == last]
        upserts = [f"{self.path}/{name}" for n, name in commits if n > last]
        return reader.parquet(*snapshot) if snapshot else None, reader.parquet(*upserts) if upserts else None

    def _current(self) -> DataFrame:
        """One row per key: of the largest version, and of those the last written."""
        snapshot, upserts = self._parts()
        names = self._stored_schema().fieldNames()
        if upserts is None:
            return self.spark.createDataFrame([], self._stored_schema()) if snapshot is None else snapshot.select(*names)
        key, order = list(self.table.key), F.struct(*self.version, self.NUMBER)
        newest = lambda rows: rows.groupBy(*key).agg(F.max_by(F.struct(*names), order).alias("row")).select("row.*")
        if snapshot is None:
            return newest(upserts)
        # Only rows of the snapshot whose keys were written again take part in the comparison.
        touched = upserts.select(*key).distinct()
        again = snapshot.join(touched, key, "left_semi").select(*upserts.columns)
        return snapshot.join(touched, key, "left_anti").select(*names).unionByName(newest(again.unionByName(upserts)))

    def create_if_absent(self, initial: DataFrame | None = None) -> bool:
        if self._commits():
            return False
        rows = self.spark.createDataFrame([], self._stored_schema()) if initial is None else self._typed(initial)
        self._commit(rows, "v", "create")
        return True

    def _typed(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the stored columns; those they lack are null."""
        return rows.select(*[F.col(f.name).cast(f.dataType) if f.name in rows.columns
                             else F.lit(None).cast(f.dataType).alias(f.name) for f in self._stored_schema().fields])

    def _commit(self, rows: DataFrame, kind: str, tag: str) -> None:
        # Number past every folder, committed or not, so an interrupted write is never
        # reused or overwritten.
        taken = [int(name[2:].split("-")[0]) for name in files.list_names(self.spark, self.path)
                 if name.startswith(("v=", "d="))]
        n = max(taken) + 1 if taken else 0
        rows.withColumn(self.NUMBER, F.lit(n).cast("long")).write.mode("errorifexists").parquet(f"{self.path}/{kind}={n}-{tag}")

    def applied(self, batch_id: str) -> bool:
        return any(name.endswith(f"-b{batch_id}") for _, name in self._commits())

    def upsert(self, rows: DataFrame, batch_id: str | None = None, attempts: int = 3) -> None:
        """Add ``rows`` in one commit.  A failed attempt leaves nothing committed and is
        retried; a batch id already committed is skipped, so a retry or a replay is never
        applied twice."""
        for attempt in range(attempts):
            if batch_id is not None and self.applied(batch_id):
                return
            try:
                self._merge(rows, batch_id)
                break
            except Exception:
                if attempt == attempts - 1:
                    raise
                time.sleep(0.5 * (attempt + 1))
        commits = self._commits()
        if sum(n > max((m for m, name in commits if name.startswith("v=")), default=-1) for n, _ in commits) >= self.merge_after:
            self.merge()

    def _merge(self, rows: DataFrame, batch_id: str | None) -> None:
        self._commit(self._typed(rows), "d", f"b{batch_id}" if batch_id is not None else uuid.uuid4().hex[:8])

    def merge(self) -> None:
        """Write the whole table as a new snapshot, which makes later reads cheaper."""
        self._commit(self._current(), "v", "merged")

    def read(self) -> DataFrame:
        return self._current().select(*self.table.columns)


class JdbcKeyedTable(KeyedTable):
    """A keyed table in a PostgreSQL database, written by staged upsert.

    ``options`` are Spark JDBC options (``url``, ``user``, ``password``, ``driver``).
    Each upsert writes the rows to a staging table named after the batch, merges it
    with one ``INSERT ... ON CONFLICT DO UPDATE`` and drops it; the merge is retried
    up to ``retries`` times and is safe to repeat, since it writes absolute values
    and, with versions, only newer rows.
    """

    def __init__(self, spark: SparkSession, table: TableDef, options: dict[str, str],
                 version: tuple[str, ...] = (), retries: int = JDBC_RETRIES, batch_size: int = JDBC_BATCH_SIZE):
        self.spark = spark
        self.table = table
        self.options = dict(options)
        self.version = version
        self.retries = retries
        self.batch_size = batch_size

    @property
    def _marker(self) -> str:
        return f"{self.table.name}_batches"

    def applied(self, batch_id: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        conn = jvm.java.sql.DriverManager.getConnection(self.options["url"], self._props())
        try:
            stmt = conn.createStatement()
            stmt.execute(f"CREATE TABLE IF NOT EXISTS {self._marker} (batch_id VARCHAR(255) PRIMARY KEY)")
            rs = stmt.executeQuery(f"SELECT 1 FROM {self._marker} WHERE batch_id = '{batch_id}'")
            return bool(rs.next())
        finally:
            conn.close()

    def _props(self):
        props = self.spark.sparkContext._jvm.java.util.Properties()
        for k in ("user", "password"):
            if k in self.options:
                props.setProperty(k, self.options[k])
        return props

    def _execute(self, sql: str) -> None:
        """Run ``;``-and-newline separated statements in one transaction, with retries."""
        jvm = self.spark.sparkContext._jvm
        props = self._props()
        if "driver" in self.options:
            jvm.java.lang.Class.forName(self.options["driver"])
        last = None
        for attempt in range(self.retries):
            try:
                conn = jvm.java.sql.DriverManager.getConnection(self.options["url"], props)
                try:
                    conn.setAutoCommit(False)
                    stmt = conn.createStatement()
                    for statement in sql.split(";\n"):
                        stmt.execute(statement)
                    stmt.close()
                    conn.commit()
                finally:
                    conn.close()
                return
            except Exception as exc:  # retried, then raised
                last = exc
                time.sleep(min(2 ** attempt * 0.2, 5.0))
        raise last

    def exists(self) -> bool:
        jvm = self.spark.sparkContext._jvm
        conn = jvm.java.sql.DriverManager.getConnection(self.options["url"], self._props())
        try:
            tables = conn.getMetaData().getTables(None, None, self.table.name, None)
            return bool(tables.next())
        finally:
            conn.close()

    def create_if_absent(self, initial: DataFrame | None = None) -> bool:
        if self.exists():
            return False
        ddl = self.table.ddl("postgresql")
        if self.version:
            extra = ", ".join(f"{v} {'TIMESTAMPTZ' if v == 'record_timestamp' else 'BIGINT'}" for v in self.version)
            ddl = ddl.replace(", PRIMARY KEY", f", {extra}, PRIMARY KEY")
        if initial is None:
            self._execute(ddl)
        else:
            # The table and its first rows commit in one transaction.
            staging = self._stage(initial)
            self._execute(f"{ddl.rstrip().rstrip(';')};\n{self.merge_sql(staging)}")
            self._execute(f"DROP TABLE IF EXISTS {staging}")
        return True

    def _stage(self, rows: DataFrame) -> str:
        """Write rows to a new staging table; version columns they lack are null."""
        staging = f"{self.table.name}_staging_{uuid.uuid4().hex[:8]}"
        kinds = {v: "timestamp" if v == "record_timestamp" else "long" for v in self.version}
        columns = [F.col(c) if c in rows.columns else F.lit(None).cast(kinds[c]).alias(c)
                   for c in (*self.table.columns, *self.version)]
        (rows.select(*columns).write.format("jdbc").options(**self.options)
         .option("dbtable", staging).option("batchsize", str(self.batch_size)).mode("overwrite").save())
        return staging

    def merge_sql(self, staging: str) -> str:
        cols = list(self.table.columns) + list(self.version)
        key = ", ".join(self.table.key)
        select = ", ".join(f"CAST({c} AS UUID)" if c == "transaction_id" else c for c in cols)
        updates = ", ".join(f"{c} = EXCLUDED.{c}" for c in cols if c not in self.table.key)
        sql = (f"INSERT INTO {self.table.name} ({', '.join(cols)}) SELECT {select} FROM {staging} "
               f"ON CONFLICT ({key}) DO UPDATE SET {updates}")
        if self.version:
            cur = ", ".join(f"{self.table.name}.{v}" for v in self.version)
            new = ", ".join(f"EXCLUDED.{v}" for v in self.version)
            sql += f" WHERE {self.table.name}.{self.version[0]} IS NULL OR ({new}) > ({cur})"
        return sql

    def upsert(self, rows: DataFrame, batch_id: str | None = None) -> None:
        if batch_id is not None and self.applied(batch_id):
            return
        staging = self._stage(rows)
        merge = self.merge_sql(staging)
        if batch_id is not None:
            # The merge and the batch marker commit in one transaction.
            merge += f";\nINSERT INTO {self._marker} (batch_id) VALUES ('{batch_id}') ON CONFLICT DO NOTHING"
        self._execute(merge)
        self._execute(f"DROP TABLE IF EXISTS {staging}")

    def read(self) -> DataFrame:
        from tillstream.sources.jdbc import read_table

        return read_table(self.spark, self.options, self.table)
