"""Upserts into a relational database, and parallel reads from it.

Spark's JDBC writer only supports inserts and commits once per partition. Here, each task opens its own
DB-API connection and commits batches of idempotent upserts, so task retries are safe. Version stamps are
stored with each row, so the latest version wins regardless of commit order.
"""

from __future__ import annotations

import re
import sqlite3
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby, pairwise
from operator import itemgetter
from typing import Any
from urllib.parse import unquote, urlparse

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from salesflow.operators.groups import union_all
from salesflow.operators.upsert import STAMP_COLUMNS
from salesflow.session import alongside, configured, register_module_by_value
from salesflow.sources.folders import Materializer, scratch

register_module_by_value(__name__)

_FETCH_SIZE = 10_000
# A bulk load doesn't modify existing rows, so it can commit less often.
_BULK_LOAD_ROWS_PER_COMMIT = 5000
_BULK_LOAD_MARKER_TABLE = "filled_tables"
_LOCK_TIMEOUT_SECONDS = 3600
_SORTED_ROWS_PER_TASK = 100_000
# Prevent Spark from splitting a file across tasks.
_WHOLE_FILE_READ_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
}


@dataclass(frozen=True)
class Dialect:
    """Database-specific SQL syntax for parameter placeholders, upserts and column types."""

    parameter: str
    on_conflict: str
    new_value: str
    types: dict[str, str]


MYSQL = Dialect(
    parameter="%s",
    on_conflict="ON DUPLICATE KEY UPDATE",
    new_value="VALUES({})",
    types={"string": "LONGTEXT CHARACTER SET utf8mb4", "timestamp_ntz": "DATETIME(6)"},
)
# SQLite would convert a DECIMAL to a double, so decimals and timestamps are stored as text.
SQLITE = Dialect(
    parameter="?",
    on_conflict="ON CONFLICT ({key}) DO UPDATE SET",
    new_value="excluded.{}",
    types={
        "long": "INTEGER",
        "string": "TEXT",
        "decimal": "TEXT",
        "timestamp_ntz": "TEXT",
    },
)


@dataclass(frozen=True)
class Database:
    """A connection factory usable from any executor, with a limit on concurrent connections."""

    connect: Callable[[], Any]
    dialect: Dialect
    connections: int = 8

    @classmethod
    def from_url(cls, url: str, connections: int = 8) -> Database:
        """Configure from ``sqlite:///path/on/a/shared/disk.db`` or ``mysql://user:password@host:port/name``."""
        parsed_url = urlparse(url)
        if parsed_url.scheme == "sqlite":
            return cls.sqlite(unquote(parsed_url.path), connections)
        if parsed_url.scheme == "mysql":
            return cls(partial(_connect_mysql, url), MYSQL, connections)
        raise ValueError(f"unknown kind of database: {parsed_url.scheme}")

    @classmethod
    def sqlite(cls, path: str, connections: int = 8, durable: bool = True) -> Database:
        """Configure a SQLite database. Unless ``durable``, commits survive a process crash but not a power loss."""
        return cls(partial(_connect_sqlite, path, durable), SQLITE, connections)

    def execute(self, statement: str) -> list[tuple]:
        """Execute and commit one statement and return its rows. Intended for small result sets."""
        with closing(self.connect()) as connection:
            cursor = connection.cursor()
            cursor.execute(statement)
            rows = list(cursor.fetchall()) if cursor.description else []
            connection.commit()
            return rows


@dataclass(frozen=True)
class KeyedTable:
    """A database table whose primary key is a BIGINT, or a composite of a BIGINT and a short string.

    On upsert, ``updated`` columns come from a row's latest version and ``insert_only`` columns from its earliest.
    All other columns keep their originally inserted values.
    """

    database: Database
    name: str
    schema: StructType
    key: str
    sub_key: str | None = None
    updated: Sequence[str] = ()
    insert_only: Sequence[str] = ()

    def __post_init__(self) -> None:
        for name in (
            self.name,
            *self.primary_key,
            *self.schema.names,
            *self.updated,
            *self.insert_only,
        ):
            if not re.fullmatch("[A-Za-z_][A-Za-z0-9_]*", name):
                raise ValueError(f"unsafe identifier: {name!r}")

    @property
    def primary_key(self) -> list[str]:
        """The primary key column names."""
        return [self.key, self.sub_key] if self.sub_key else [self.key]

    def filled_once(self, df: DataFrame) -> KeyedTable:
        """Create and bulk load the table, unless it is already marked as loaded in the database."""
        with self.filling(df):
            return self

    @contextmanager
    def filling(self, df: DataFrame, presorted: bool = False) -> Iterator[KeyedTable]:
        """Like ``filled_once``, but load in the background so the caller can use idle cores. Waits on exit."""
        execute = self.database.execute
        definitions = [
            f"{field.name} {self._column_type(field)}" for field in self.schema
        ]
        definitions += [
            *(f"{name} VARCHAR(64)" for name in STAMP_COLUMNS),
            f"PRIMARY KEY ({', '.join(self.primary_key)})",
        ]
        execute(f"CREATE TABLE IF NOT EXISTS {self.name} ({', '.join(definitions)})")
        execute(
            f"CREATE TABLE IF NOT EXISTS {_BULK_LOAD_MARKER_TABLE} (name VARCHAR(64) PRIMARY KEY)"
        )
        if execute(
            f"SELECT 1 FROM {_BULK_LOAD_MARKER_TABLE} WHERE name = '{self.name}'"
        ):
            yield self
            return
        with scratch(df.sparkSession) as materialize:
            staged_df = materialize(self._prepared(df, presorted))
            with alongside(
                df.sparkSession,
                lambda: self._send(staged_df, _BULK_LOAD_ROWS_PER_COMMIT),
            ):
                yield self
        execute(f"INSERT INTO {_BULK_LOAD_MARKER_TABLE} VALUES ('{self.name}')")

    def upsert_statement(self) -> str:
        """Build the upsert statement, which resolves key conflicts by comparing version stamps."""
        dialect = self.database.dialect
        columns = [*self.schema.names, *STAMP_COLUMNS]
        incoming, (first_stamp, last_stamp) = dialect.new_value.format, STAMP_COLUMNS
        # MySQL evaluates assignments left to right, so each stamp must come after the columns that depend on it.
        conditions = {
            name: f"{incoming(first_stamp)} < {first_stamp}"
            for name in (*self.insert_only, first_stamp)
        }
        conditions |= {
            name: f"{incoming(last_stamp)} >= {last_stamp}"
            for name in (*self.updated, last_stamp)
        }
        assignments = (
            f"{name} = CASE WHEN {condition} THEN {incoming(name)} ELSE {name} END"
            for name, condition in conditions.items()
        )
        return (
            f"INSERT INTO {self.name} ({', '.join(columns)}) "
            f"VALUES ({', '.join([dialect.parameter] * len(columns))}) "
            f"{dialect.on_conflict.format(key=', '.join(self.primary_key))} {', '.join(assignments)}"
        )

    def parameters(self, df: DataFrame) -> list[Column]:
        """Return the upsert's bind parameters. Missing columns default to null and missing stamps to the oldest."""
        # Send decimals and timestamps as strings to avoid float and time zone conversions in any database.
        cast_types = {
            field.name: "long" if field.dataType.typeName() == "long" else "string"
            for field in self.schema
        }
        values = {
            name: (F.col(name) if name in df.columns else F.lit(None)).cast(
                cast_types[name]
            )
            for name in cast_types
        }
        values |= {
            name: (
                _encode_sortable_stamp(F.col(name))
                if name in df.columns
                else F.lit("0")
            )
            for name in STAMP_COLUMNS
        }
        return [value.alias(name) for name, value in values.items()]

    def upsert(self, df: DataFrame, commit_every: int, presorted: bool = False) -> int:
        """Upsert rows and return the row count. Set ``presorted`` if they are range-partitioned and sorted by key.

        Rows are sorted into key ranges and materialized using all cores. Each connection then streams its
        own ranges, which keeps memory use low and avoids lock contention.
        A failed batch is rolled back and fails the job; earlier batches stay committed.
        """
        if commit_every < 1:
            raise ValueError("a commit needs at least one row")
        with scratch(df.sparkSession) as materialize:
            return self._send(materialize(self._prepared(df, presorted)), commit_every)

    def read(
        self, keys_df: DataFrame, columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the whole table in parallel by key range, optionally selecting only some columns.

        Range boundaries are quantiles of ``keys_df``, so the database doesn't need to sort or count.
        """
        schema = StructType(
            [self.schema[name] for name in columns or self.schema.names]
        )
        num_partitions = self.database.connections
        quantiles = F.percentile_approx(
            self.key, [i / num_partitions for i in range(num_partitions)]
        )
        boundaries = sorted(set((keys_df.select(quantiles).first()[0] or [])[1:]))
        query_prefix = (
            f"SELECT {', '.join(schema.names)} FROM {self.name} WHERE {self.key}"
        )
        queries = [
            f"{query_prefix} BETWEEN {start:d} AND {end - 1:d}"
            for start, end in pairwise([-(2**63), *boundaries, 2**63])
        ]
        fetch = partial(
            _fetch_query_batches,
            self.database.connect,
            queries,
            to_arrow_schema(schema),
        )
        return keys_df.sparkSession.range(
            len(queries), numPartitions=num_partitions
        ).mapInArrow(fetch, schema)

    def _prepared(self, df: DataFrame, presorted: bool) -> DataFrame:
        if not presorted:
            df = df.repartitionByRange(*self.primary_key).sortWithinPartitions(
                *self.primary_key
            )
        return df.select(*self.parameters(df))

    def _send(self, staged_df: DataFrame, commit_every: int) -> int:
        write_partition = partial(
            _write, self.database.connect, self.upsert_statement(), commit_every
        )
        counts_df = staged_df.coalesce(self.database.connections).mapInArrow(
            write_partition, "written BIGINT"
        )
        return counts_df.select(F.sum("written")).first()[0] or 0

    def _column_type(self, field: StructField) -> str:
        if field.name == self.sub_key:
            return "VARCHAR(64)"
        data_type = field.dataType
        return self.database.dialect.types.get(
            data_type.typeName(), data_type.simpleString()
        )


def upsert_in_transactions(
    writes: Sequence[tuple[KeyedTable, DataFrame]],
    run_col: str,
    batch_col: str,
    materialize: Materializer,
) -> DataFrame:
    """Upsert into tables in the same database, with one transaction per ``(run_col, batch_col)`` group.

    Each run's batches execute in order. If the database rejects a row, its batch is rolled back and the rest
    of the run is skipped. Returns each uncommitted batch with its ``refusal``: ``refused`` or ``after_lost_batch``.

    Runs are sorted and materialized with a task count scaled to the row count. Connections then stream whole files.
    """
    database = writes[0][0].database
    aliases = [f"table_{i}" for i in range(len(writes))]
    combined_df = union_all(
        *(
            df.select(
                run_col,
                batch_col,
                F.lit(i).alias("table"),
                F.struct(*table.parameters(df)).alias(alias),
            )
            for i, (alias, (table, df)) in enumerate(zip(aliases, writes))
        )
    )
    write_partition = partial(
        _execute_transactions,
        database.connect,
        [table.upsert_statement() for table, _ in writes],
    )
    key_cols = (
        f"{alias}.{column}"
        for alias, (table, _) in zip(aliases, writes)
        for column in table.primary_key
    )
    num_partitions = max(
        combined_df.sparkSession.sparkContext.defaultParallelism,
        combined_df.count() // _SORTED_ROWS_PER_TASK,
    )
    # Acquire locks in table and key order to prevent deadlocks between connections.
    sorted_df = combined_df.repartition(num_partitions, run_col).sortWithinPartitions(
        run_col, batch_col, "table", *key_cols
    )
    with configured(
        combined_df.sparkSession, {"spark.sql.files.maxRecordsPerFile": "0"}
    ):
        staged_df = materialize(sorted_df).coalesce(database.connections)
    with configured(combined_df.sparkSession, _WHOLE_FILE_READ_SETTINGS):
        return materialize(
            staged_df.mapInArrow(
                write_partition, "run LONG, batch LONG, refusal STRING"
            ).toDF(run_col, batch_col, "refusal")
        )


def _encode_sortable_stamp(stamp: Column) -> Column:
    """Encode a version stamp as an order-preserving string of digits that sorts after "0"."""
    return F.concat(
        F.rpad(F.regexp_replace(stamp["at"].cast("string"), r"\D", ""), 20, "0"),
        F.lpad(
            (stamp["serial"].cast("decimal(20)") - F.lit(-(2**63))).cast("string"),
            20,
            "0",
        ),
        *(
            F.lpad(F.zeroifnull(stamp[name]).cast("string"), 10, "0")
            for name in ("pos", "line_pos")
        ),
    )


def _iter_row_tuples(columns: Sequence[pa.Array]) -> Iterator[tuple]:
    """Convert integer and string columns to row tuples.

    NumPy is much faster, but is skipped for integer columns with nulls, which it would cast to float.
    """

    def to_list(column: pa.Array) -> list:
        if column.null_count and pa.types.is_integer(column.type):
            return column.to_pylist()
        return column.to_numpy(zero_copy_only=False).tolist()

    return zip(*map(to_list, columns))


def _iter_routed_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Yield each row's run ID, batch ID, target table index and values for that table."""
    rows_by_table = [
        _iter_row_tuples(column.drop_null().flatten()) for column in batch.columns[3:]
    ]
    return (
        (run_id, batch_id, table_index, next(rows_by_table[table_index]))
        for run_id, batch_id, table_index in _iter_row_tuples(batch.columns[:3])
    )


def _execute_transactions(
    connect: Callable[[], Any],
    statements: Sequence[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in _iter_routed_rows(batch))
    aborted_run_id = None
    with closing(connect()) as connection:
        for (run_id, batch_id), batch_rows in groupby(rows, itemgetter(0, 1)):
            if run_id == aborted_run_id:
                yield pa.record_batch(
                    {
                        "run": [run_id],
                        "batch": [batch_id],
                        "refusal": ["after_lost_batch"],
                    }
                )
                continue
            try:
                for table_index, table_rows in groupby(batch_rows, itemgetter(2)):
                    for chunk in batched(map(itemgetter(3), table_rows), _FETCH_SIZE):
                        connection.cursor().executemany(statements[table_index], chunk)
                connection.commit()
            except (connection.IntegrityError, connection.DataError):
                connection.rollback()
                aborted_run_id = run_id
                yield pa.record_batch(
                    {"run": [run_id], "batch": [batch_id], "refusal": ["refused"]}
                )


def _write(
    connect: Callable[[], Any],
    statement: str,
    commit_every: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    with closing(connect()) as connection:
        for batch in batches:
            rows = list(_iter_row_tuples(batch.columns))
            for start in range(0, len(rows), commit_every):
                try:
                    connection.cursor().executemany(
                        statement, rows[start : start + commit_every]
                    )
                    connection.commit()
                except Exception:
                    connection.rollback()
                    raise
            yield pa.record_batch({"written": [len(rows)]})


def _fetch_query_batches(
    connect: Callable[[], Any],
    queries: Sequence[str],
    schema: pa.Schema,
    numbers: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for query_index in (
        index for batch in numbers for index in batch["id"].to_pylist()
    ):
        with closing(connect()) as connection:
            cursor = connection.cursor()
            cursor.execute(queries[query_index])
            while rows := cursor.fetchmany(_FETCH_SIZE):
                columns = [pa.array(values) for values in zip(*rows)]
                yield pa.record_batch(columns, names=schema.names).cast(schema)


def _connect_sqlite(path: str, durable: bool) -> sqlite3.Connection:
    connection = sqlite3.connect(path, timeout=_LOCK_TIMEOUT_SECONDS)
    connection.execute(f"PRAGMA synchronous = {'FULL' if durable else 'OFF'}")
    # Reuse the journal file, since recreating it costs more than a small commit.
    connection.execute("PRAGMA journal_mode = PERSIST")
    return connection


def _connect_mysql(url: str) -> Any:
    try:
        import pymysql
    except ImportError as error:
        raise RuntimeError(
            "MySQL needs the pymysql package on every executor"
        ) from error
    parsed_url = urlparse(url)
    return pymysql.connect(
        host=parsed_url.hostname,
        port=parsed_url.port or 3306,
        user=unquote(parsed_url.username or ""),
        password=unquote(parsed_url.password or ""),
        database=parsed_url.path.lstrip("/"),
        charset="utf8mb4",
        cursorclass=pymysql.cursors.SSCursor,
    )
