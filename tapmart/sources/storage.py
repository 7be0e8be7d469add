"""Versioned table storage with atomic writes.

Spark's overwrite mode deletes a table before it writes the new one, so a failure in between loses
the data. Here each write goes to a new, numbered directory under the table's path and is committed only
once Spark has written its ``_SUCCESS`` marker. A table has one writer at a time; no files are ever deleted.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tapmart.functions.columns import all_of, sql_name, sql_string_literal
from tapmart.operators.dedup import keep_first
from tapmart.operators.sizing import broadcast_if_small
from tapmart.schemas import BOOLEAN, DATE, TEXT
from tapmart.sources.catalog import create_empty_df, read_csv, register_view
from tapmart.sources.files import glob, qualify_path
from tapmart.sources.scratch import new_scratch_path

_FULL = "full"
_APPEND = "append"
_UPSERT = "upsert"
# Internal metadata columns. Input data must not use these names.
RESERVED_COLUMNS = _WRITE, _DELETED, _PERIOD = "_write", "_deleted", "_period"
# A table is fully rewritten when its upserted rows reach this fraction of its base rows.
_COMPACTION_RATIO = 0.1


class _Write(NamedTuple):
    number: int
    kind: str
    batch: str
    folder: str
    # This write supersedes all earlier writes from this version number on.
    since: int

    @classmethod
    def of(cls, path: str) -> _Write:
        version, kind, since, batch_id = re.search(
            r"=(\d+)\.([a-z]+)(\d*)\.([\w-]*)\.\w+$", path
        ).groups()
        return cls(
            int(version),
            kind,
            batch_id,
            path,
            0 if kind == _FULL else int(since or version),
        )

    @property
    def span(self) -> int:
        return self.number - self.since + 1


Listings = dict[str, list[_Write]]
_listings: ContextVar[Listings] = ContextVar("listings")


@contextmanager
def sole_writer(listings: Listings) -> Iterator[None]:
    """Cache table listings across blocks that share ``listings``. Assumes there are no other writers."""
    token = _listings.set(listings)
    try:
        yield
    finally:
        _listings.reset(token)


@dataclass(frozen=True)
class View:
    """A persistent catalog view of a table's current rows matching ``where``. Empty ``columns`` selects all."""

    name: str
    description: str = ""
    columns: Sequence[str] = ()
    where: str = "true"


@dataclass
class Table:
    """A table made up of its latest full write and any subsequent appends or upserts.

    A write may carry a ``batch_id``. Only the first committed write of a batch takes effect, so
    retries after a failure are idempotent. Upserts require ``keys``. With a ``schema``, a table that
    was never written reads as empty. ``period`` is a date expression, such as the first day of the
    month, used to partition the files. The ``views`` are refreshed after every write.

    Every ``changes_per_fold`` incremental writes of similar size are compacted into one, so even a
    million batches leave only a few dozen directories to read.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str] = ()
    schema: StructType | None = None
    partition_by: Sequence[str] = ()
    fmt: str = "parquet"
    period: Column | None = None
    views: Sequence[View] = ()
    changes_per_fold: int = 16

    def exists(self) -> bool:
        """Return whether the table has any committed write."""
        return bool(self._completed())

    def was_replaced(self) -> bool:
        """Return whether the table has a committed full write."""
        return any(write.kind == _FULL for write in self._completed())

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored rows."""
        return self._rows(self._change(df, _FULL))

    def append(self, df: DataFrame, batch_id: str = "") -> None:
        """Append ``df`` to a table without keys."""
        if self.keys:
            raise ValueError(f"{self.path} has keys; use upsert")
        self._change(df, _APPEND, batch_id)

    def upsert(
        self, df: DataFrame, batch_id: str = "", delete_where: Column | None = None
    ) -> None:
        """Insert or update one row per key; rows matching ``delete_where`` delete their key instead.

        Only ``df`` is written. To keep reads cheap, the table is compacted once enough changes accumulate.
        """
        if not self.keys:
            raise ValueError(f"{self.path} has no keys; use append")
        is_deleted = (
            F.lit(False) if delete_where is None else delete_where.eqNullSafe(True)
        )
        self._change(df.withColumn(_DELETED, is_deleted), _UPSERT, batch_id)

    def read(
        self, period_filter: Callable[[Column], Column] | None = None
    ) -> DataFrame:
        """Return a snapshot of the table; later writes do not affect the DataFrame.

        ``period_filter`` is a predicate on the period, used for partition pruning. Use it only on tables
        where a key never moves to another period.
        """
        return self._rows(_get_active_writes(self._completed()), period_filter)

    def lookup(
        self,
        lookup_df: DataFrame,
        keys: Sequence[str],
        periods: Column | None = None,
        skip: Sequence[str] = (),
    ) -> DataFrame:
        """Return the rows that match the materialized ``lookup_df`` on ``keys`` (some or all of the table's keys).

        The table is not shuffled if the lookup keys are small enough to broadcast. If it is partitioned by period,
        only the null partition and the lookup rows' periods are read; the array column ``periods`` overrides the latter.
        Pass an earlier result of ``folders()`` as ``skip`` to search only rows written since then.
        """
        writes = [
            write
            for write in _get_active_writes(self._completed())
            if write.folder not in skip
        ]
        versions_df = self._load(writes)
        if not writes:
            return _drop_tombstones(versions_df)
        if self.period is not None:
            periods_df = lookup_df.select(
                F.explode(F.array(self.period) if periods is None else periods)
            ).distinct()
            versions_df = versions_df.where(
                F.isnull(_PERIOD)
                | F.col(_PERIOD).isin([day for (day,) in periods_df.collect()])
            )
        matched_df = versions_df.join(
            broadcast_if_small(lookup_df.select(*keys)), list(keys), "left_semi"
        )
        return _drop_tombstones(self._latest(matched_df, writes))

    def folders(self) -> list[str]:
        """Return the directories of the active writes, oldest first."""
        return [write.folder for write in _get_active_writes(self._completed())]

    def superseded(self) -> list[str]:
        """Return directories a retention job may expire, in deletion order. The last batch is retained for retries."""
        writes = self._completed()
        return [
            write.folder
            for write in sorted(
                set(writes).difference(_get_writes_to_retain(writes)), reverse=True
            )
        ]

    def _rows(
        self,
        writes: list[_Write],
        period_filter: Callable[[Column], Column] | None = None,
    ) -> DataFrame:
        base_writes, upserts = self._layers(writes)
        base_df = self._load(base_writes, period_filter).drop(*RESERVED_COLUMNS)
        if not upserts:
            return base_df
        changes_df = self._load(upserts, period_filter)
        latest_df = _drop_tombstones(self._latest(changes_df, upserts))
        if not base_writes:
            return latest_df.select(*map(sql_name, base_df.columns))
        changed_keys_df = broadcast_if_small(changes_df.select(*self.keys)).alias(
            "change"
        )
        join_condition = all_of(
            F.col(f"base.{key}").eqNullSafe(F.col(f"change.{key}")) for key in self.keys
        )
        unchanged_df = base_df.alias("base").join(
            changed_keys_df, join_condition, "left_anti"
        )
        return unchanged_df.unionByName(latest_df)

    def _layers(self, writes: list[_Write]) -> tuple[list[_Write], list[_Write]]:
        """Split ``writes`` into base writes (full or append) and upserts."""
        upserts = [write for write in writes if write.kind == _UPSERT]
        if upserts and not self.keys:
            raise ValueError(
                f"{self.path} holds upserts; open it with its keys, or by its name in the catalog"
            )
        return [write for write in writes if write.kind != _UPSERT], upserts

    def _latest(self, versions_df: DataFrame, writes: list[_Write]) -> DataFrame:
        return (
            keep_first(versions_df, self.keys, [F.desc(_WRITE)])
            if self.keys and len(writes) > 1
            else versions_df
        )

    def _load(
        self,
        writes: list[_Write],
        period_filter: Callable[[Column], Column] | None = None,
    ) -> DataFrame:
        if self.schema is None:
            if not (paths := self.folders()):
                raise FileNotFoundError(f"no table has been written to {self.path}")
            self.schema = (
                self.spark.read.load(paths[-1], self.fmt).drop(_DELETED, _PERIOD).schema
            )
        schema = (
            StructType(list(self.schema))
            .add(_DELETED, BOOLEAN)
            .add(_WRITE, TEXT)
            .add(_PERIOD, DATE)
        )
        if not writes:
            return create_empty_df(self.spark, schema)
        df = self.spark.read.load(
            [write.folder for write in writes], self.fmt, schema, basePath=self.path
        )
        return df.where(period_filter(F.col(_PERIOD))) if period_filter else df

    def _change(self, df: DataFrame, kind: str, batch_id: str = "") -> list[_Write]:
        """Write ``df``, compact if needed, refresh the views and return the active writes."""
        if not re.fullmatch(r"[\w-]*", batch_id):
            raise ValueError(
                f"a batch name may hold only letters, digits, '_' and '-', unlike {batch_id!r}"
            )
        with sole_writer(_listings.get({})):
            writes = self._write(df, kind, batch_id)
            while to_compact := self._foldable(writes):
                base_writes, upserts = self._layers(writes)
                if (
                    upserts
                    and self._load(upserts).count()
                    >= _COMPACTION_RATIO * self._load(base_writes).count()
                ):
                    writes = self._write(self._rows(writes), _FULL)
                else:
                    compacted_df = self._latest(
                        self._load(to_compact), to_compact
                    ).drop(_WRITE, _PERIOD)
                    writes = self._write(compacted_df, f"{kind}{to_compact[0].since}")
        for view in self.views:
            self._define(view, writes)
        return writes

    def _foldable(self, writes: list[_Write]) -> list[_Write]:
        recent = [write for write in writes if write.kind != _FULL][
            -self.changes_per_fold :
        ]
        return (
            recent
            if len(recent) == self.changes_per_fold > 1
            and recent[0].span < 2 * recent[-1].span
            else []
        )

    def _write(self, df: DataFrame, kind: str, batch_id: str = "") -> list[_Write]:
        previous_writes = self._completed()
        version = max((write.number for write in previous_writes), default=0) + 1
        path = f"{self.path}/{_WRITE}={version:010d}.{kind}.{batch_id}.{uuid.uuid4().hex[:12]}"
        self.schema, partition_cols = df.drop(_DELETED).schema, list(self.partition_by)
        if self.period is not None:
            df, partition_cols = df.withColumn(_PERIOD, self.period), [
                *partition_cols,
                _PERIOD,
            ]
            # Upsert batches are small, so rebalance to avoid writing a small file per task and period.
            df = df.hint("rebalance", _PERIOD) if self.keys else df
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.save(path, self.fmt, partitionBy=partition_cols)
        if partition_cols and not glob(self.spark, f"{path}/*=*"):
            # Spark writes no partitions for an empty DataFrame, so readers could not infer the schema.
            null_partition = "/".join(
                f"{name}=__HIVE_DEFAULT_PARTITION__" for name in partition_cols
            )
            create_empty_df(self.spark, df.drop(*partition_cols).schema).write.save(
                f"{path}/{null_partition}", self.fmt
            )
        _listings.get()[self.path] = _get_writes_to_retain(
            [*previous_writes, _Write.of(path)]
        )
        return _get_active_writes(self._completed())

    def _define(self, view: View, writes: list[_Write]) -> None:
        """Create or replace ``view`` with the SQL equivalent of ``read``, since a catalog can only persist SQL views."""

        def build_union_sql(sources: list[_Write], columns: str) -> str:
            selects = (
                f"SELECT {columns}, {write.number} AS {_WRITE} FROM {self.fmt}.`{write.folder}`"
                for write in sources
            )
            return " UNION ALL ".join(selects)

        base_writes, upserts = self._layers(writes)
        columns = ", ".join(map(sql_name, self.schema.names))
        keys = list(map(sql_name, self.keys))
        rows_sql = build_union_sql(base_writes, columns)
        if upserts:
            changes_sql = build_union_sql(upserts, f"{columns}, {_DELETED}")
            row_number_sql = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {_WRITE} DESC) AS _place"
            join_condition = " AND ".join(
                f"base.{key} <=> change.{key}" for key in keys
            )
            unchanged_sql = f"SELECT * FROM ({rows_sql}) base ANTI JOIN ({changes_sql}) change ON {join_condition} UNION ALL "
            latest_sql = f"SELECT {columns}, {_WRITE} FROM (SELECT *, {row_number_sql} FROM ({changes_sql}))"
            rows_sql = f"{unchanged_sql if base_writes else ''}{latest_sql} WHERE _place = 1 AND NOT {_DELETED}"
        query = f"SELECT {', '.join(map(sql_name, view.columns)) or columns} FROM ({rows_sql}) WHERE {view.where}"
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view.name} COMMENT {sql_string_literal(view.description)} AS {query}"
        )

    def _completed(self) -> list[_Write]:
        cache = _listings.get({})
        if self.path not in cache:
            markers = glob(self.spark, f"{self.path}/{_WRITE}=*/_SUCCESS")
            cache[self.path] = sorted(
                _Write.of(f"{self.path}/{marker.split('/')[-2]}") for marker in markers
            )
        return cache[self.path]


def _drop_tombstones(latest_df: DataFrame) -> DataFrame:
    return latest_df.where(f"{_DELETED} IS NOT TRUE").drop(*RESERVED_COLUMNS)


def _get_active_writes(writes: list[_Write]) -> list[_Write]:
    """Return the writes that have not been superseded, ignoring duplicates from retried batches."""
    first_write_by_batch = {
        write.batch or write.folder: write for write in reversed(writes)
    }
    active: list[_Write] = []
    for write in sorted(first_write_by_batch.values(), reverse=True):
        if not active or write.number < active[-1].since:
            active.append(write)
    return active[::-1]


def _get_writes_to_retain(writes: list[_Write]) -> list[_Write]:
    last_batch_id = next(
        (write.batch for write in reversed(writes) if write.batch), None
    )
    return sorted(
        {
            *_get_active_writes(writes),
            *[write for write in writes if write.batch == last_batch_id],
        }
    )


class Warehouse:
    """The tables under one location; without one, under a new folder in ``spark.checkpoint.dir``.

    With a ``database``, every table gets a lasting name in the catalog, which follows its writes. Published
    tables also get a view in the session. ``failed_checks`` gathers the error checks that failed on it.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        database: str | None = None,
        fmt: str = "parquet",
    ) -> None:
        self.spark = spark
        self.database = database
        self.fmt = fmt
        self.location = (
            qualify_path(spark, location)
            if location
            else new_scratch_path(spark, "warehouse")
        )
        self.failed_checks: list[tuple[str, str, str]] = []
        if database is not None:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")

    @classmethod
    def at(cls, spark: SparkSession, target: Target) -> Warehouse:
        """Return ``target`` if it is already a warehouse, otherwise a warehouse at that location."""
        return target if isinstance(target, cls) else cls(spark, target)

    def named(self) -> Warehouse:
        """Create a catalog database for this warehouse if it has none, and return the warehouse."""
        if self.database is None:
            self.database = (
                f"tapmart_{uuid.uuid5(uuid.NAMESPACE_URL, self.location).hex[:12]}"
            )
            location_sql = sql_string_literal(f"{self.location}/managed")
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {location_sql}"
            )
        return self

    def table(
        self,
        name: str,
        keys: Sequence[str] = (),
        schema: StructType | None = None,
        partition_by: Sequence[str] = (),
        period: Column | None = None,
        views: Sequence[View] = (),
    ) -> Table:
        """Return the table ``name``, which may not exist yet. ``views`` defaults to one catalog view of that name."""
        qualified_views = [
            replace(view, name=f"{self.database}.{view.name}")
            for view in views or [View(name)]
            if self.database
        ]
        return Table(
            self.spark,
            f"{self.location}/{name}",
            keys,
            schema,
            partition_by,
            self.fmt,
            period,
            qualified_views,
        )

    def publish(
        self,
        name: str,
        df: DataFrame,
        period: Column | None = None,
        description: str = "",
    ) -> DataFrame:
        """Overwrite the table ``name`` with ``df``, refresh its views and return the stored rows."""
        return register_view(
            self.table(name, period=period, views=[View(name, description)]).replace(
                df
            ),
            name,
        )


# A job's output destination: a warehouse, a path, or None for a new scratch directory.
Target = Warehouse | str | None


def open_table(
    spark: SparkSession, name_or_path: str, fmt: str = "parquet"
) -> DataFrame:
    """Read a view or catalog table by name, or ``.csv`` files, a versioned table or other files by path."""
    if "/" not in name_or_path:
        return spark.table(name_or_path)
    if name_or_path.endswith(".csv"):
        return read_csv(spark, name_or_path)
    table = Table(spark, name_or_path.rstrip("/"), fmt=fmt)
    return table.read() if table.exists() else spark.read.load(name_or_path, fmt)
