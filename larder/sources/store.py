"""Versioned Parquet tables with all-or-nothing publishing.

A refresh writes every table to a new version folder, checks it, and only
then publishes: one small append to the store's catalog names the new
versions of all tables of the refresh at once. Readers resolve a table
through the catalog, so a failed or half-written refresh is never visible
and the previous versions stay readable. Old versions are kept; nothing is
deleted.

A table that changes a little at a time is kept as a base and change sets,
which readers merge by key. A new change set takes in those before it that are
not much larger, so there are few of them and a batch writes in proportion to
its own size.

Layout under ``root``::

    <root>/<table>/v=<version>/part-*.parquet   one folder per written version or change set
    <root>/_catalog/part-*.parquet              what makes up each published version
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Tables of one refresh written at the same time.
MAX_PARALLEL_WRITES = 4

CATALOG_SCHEMA = (
    "table_name string, path string, rows bigint, refresh_id string, published_at timestamp_ntz, "
    "changes array<struct<path: string, rows: bigint>>, keys array<string>, sums array<string>, "
    "bucket_by array<string>, buckets int, inputs map<string, string>"
)

# Change sets may carry this boolean column: rows in which it is true delete their key.
GONE = "_gone"


@dataclass(frozen=True)
class Layout:
    """How a table is laid out on write.

    ``cluster_by`` range-partitions and sorts rows by the keys, so Parquet
    row-group statistics let key lookups skip most files; ``partitions``
    sets the file count (None lets Spark choose). ``bucket_by`` deals rows into
    hash buckets instead, as many as the session has shuffle partitions: joins
    and aggregates by these keys then need no shuffle.
    """

    cluster_by: Sequence[str] = ()
    partitions: int | None = None
    bucket_by: Sequence[str] = ()


@dataclass(frozen=True)
class Version:
    """A written table: its base, later change sets (path, rows) and how to read them.

    With ``sums``, rows of one key add up in those columns; otherwise the latest
    replaces the others. ``inputs`` names the versions of the tables it was built from.
    """

    path: str
    rows: int
    changes: Sequence[tuple[str, int]] = ()
    keys: Sequence[str] = ()
    sums: Sequence[str] = ()
    bucket_by: Sequence[str] = ()
    buckets: int = 0
    inputs: Mapping[str, str] = field(default_factory=dict)


def clustered(df: DataFrame, keys: Sequence[str], partitions: int | None = None) -> DataFrame:
    """``df`` range-partitioned and sorted by ``keys``."""
    ordered = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    return ordered.sortWithinPartitions(*keys)


def write_clustered(df: DataFrame, path: str, keys: Sequence[str], partitions: int | None = None) -> None:
    """Write ``df`` range-partitioned and sorted by ``keys`` (fast scans and key lookups)."""
    clustered(df, keys, partitions).write.mode("errorifexists").parquet(path)


def _bucket_table(path: str) -> str:
    """The session's name for a bucketed folder; Spark knows buckets only by table."""
    return f"larder_{hashlib.sha1(path.encode()).hexdigest()[:20]}"


def merge_changes(parts: Sequence[DataFrame], keys: Sequence[str], sums: Sequence[str] = ()) -> DataFrame:
    """A base and its change sets, oldest first, as one table. Keys are unique in each part and not NULL.

    Replaced rows are filtered out of older parts by an anti join, which Spark turns
    into a broadcast where the newer part is small.
    """
    if sums and len(parts) > 1:
        return reduce(DataFrame.unionByName, parts).groupBy(*keys).agg(*(F.sum(c).cast(dict(parts[0].dtypes)[c]).alias(c) for c in sums))
    return reduce(lambda old, new: old.join(new.select(*keys), list(keys), "left_anti").select(*new.columns).unionByName(new), parts)


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def catalog_path(self) -> str:
        return f"{self.root}/_catalog"

    def catalog(self) -> DataFrame:
        try:
            return self.spark.read.schema(CATALOG_SCHEMA).parquet(self.catalog_path)
        except AnalysisException:
            return self.spark.createDataFrame([], CATALOG_SCHEMA)

    def current(self) -> dict[str, Version]:
        """Latest published version of every table (one row per table reaches the driver)."""
        columns = [F.col(f) for f in Version.__dataclass_fields__]
        latest = self.catalog().groupBy("table_name").agg(F.max_by(F.struct(*columns), "published_at").alias("v")).collect()
        return {
            r["table_name"]: Version(**{k: v for k, v in r["v"].asDict().items() if v is not None and k != "changes"}, changes=[tuple(c) for c in r["v"]["changes"] or ()])
            for r in latest
        }

    def path(self, name: str) -> str | None:
        entry = self.current().get(name)
        return entry.path if entry else None

    def read(self, name: str) -> DataFrame:
        version = self.current().get(name)
        if version is None:
            raise KeyError(f"table {name!r} has no published version under {self.root}")
        return self.read_version(version)

    def read_version(self, version: Version) -> DataFrame:
        parts = [self._folder(path, version) for path in (version.path, *(path for path, _ in version.changes))]
        df = merge_changes(parts, version.keys, version.sums)
        return df.where(~F.col(GONE)).drop(GONE) if GONE in df.columns else df

    def _folder(self, path: str, version: Version) -> DataFrame:
        if not version.bucket_by:
            return self.spark.read.parquet(path)
        table = _bucket_table(path)
        if not self.spark.catalog.tableExists(table):
            columns = ", ".join(f"`{c}` {t}" for c, t in self.spark.read.parquet(path).dtypes)
            keys = ", ".join(f"`{k}`" for k in version.bucket_by)
            place = path.replace("'", "\\'")
            self.spark.sql(
                f"create table {table} ({columns}) using parquet options (path '{place}') clustered by ({keys}) sorted by ({keys}) into {version.buckets} buckets"
            )
        return self.spark.table(table)

    def write_version(self, name: str, df: DataFrame, layout: Layout | None = None, inputs: Mapping[str, str] | None = None) -> Version:
        """Write ``df`` as a new, unpublished version."""
        stamp = dt.datetime.now(dt.UTC).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]
        path = f"{self.root}/{name}/v={stamp}"
        keys, buckets = tuple(layout.bucket_by) if layout else (), 0
        if keys:
            buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            # Dealt as the buckets are, each task writes one file.
            dealt = df.repartition(buckets, *keys).write.bucketBy(buckets, *keys).sortBy(*keys)
            dealt.mode("errorifexists").format("parquet").option("path", path).saveAsTable(_bucket_table(path))
        else:
            if layout and layout.cluster_by:
                df = clustered(df, layout.cluster_by, layout.partitions)
            elif layout and layout.partitions:
                df = df.repartition(layout.partitions)
            df.write.mode("errorifexists").parquet(path)
        # Parquet answers a row count from file footers, without reading data.
        return Version(path, self.spark.read.parquet(path).count(), bucket_by=keys, buckets=buckets, inputs=inputs or {})

    def write_changes(self, name: str, changes: DataFrame, keys: Sequence[str], sums: Sequence[str] = ()) -> Version:
        """Write rows to replace (or with ``sums``, to add to) those of the same ``keys``; returns the unpublished version.

        The new change set takes in those before it, and at last the base, as long as they
        hold at most twice the rows gathered so far. Without rows the version stays as it is.
        """
        old, new = self.current().get(name), self.write_version(name, changes)
        if old is None:
            return Version(new.path, new.rows, keys=keys, sums=sums)
        if new.rows == 0:
            return old
        parts, gathered = [(old.path, old.rows), *old.changes], new.rows
        first = len(parts)
        while first and parts[first - 1][1] <= 2 * gathered:
            first -= 1
            gathered += parts[first][1]
        if first < len(parts):
            merged = merge_changes([self.spark.read.parquet(path) for path, _ in [*parts[first:], (new.path, 0)]], keys, sums)
            # Only in the base is there nothing older left for a deletion to hide.
            new = self.write_version(name, merged.where(~F.col(GONE)) if first == 0 and GONE in merged.columns else merged)
        base, *later = [*parts[:first], (new.path, new.rows)]
        return Version(*base, changes=later, keys=keys, sums=sums)

    def publish(self, versions: Mapping[str, Version]) -> str:
        """Make the given versions current together with one catalog append."""
        refresh_id = uuid.uuid4().hex
        now = dt.datetime.now(dt.UTC).replace(tzinfo=None)
        rows = [
            (name, v.path, v.rows, refresh_id, now, list(v.changes), list(v.keys), list(v.sums), list(v.bucket_by), v.buckets, dict(v.inputs))
            for name, v in versions.items()
        ]
        self.spark.createDataFrame(rows, CATALOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.catalog_path)
        return refresh_id

    def build(
        self,
        tables: Mapping[str, DataFrame],
        layouts: Mapping[str, Layout] | None = None,
        checks: Mapping[str, Callable[[DataFrame], None]] | None = None,
        inputs: Mapping[str, Mapping[str, str]] | None = None,
    ) -> dict[str, Version]:
        """Write and check several tables without publishing them."""
        layouts, checks, inputs = layouts or {}, checks or {}, inputs or {}

        def build(name: str) -> Version:
            try:
                version = self.write_version(name, tables[name], layouts.get(name), inputs.get(name))
                if name in checks:
                    checks[name](self.read_version(version))
                return version
            except Exception as exc:
                raise RuntimeError(f"refresh of {name} failed; previous versions stay current: {exc}") from exc

        # Tables are written as concurrent Spark jobs, so small tables do not
        # leave executors idle while a large one runs.
        with ThreadPoolExecutor(max_workers=min(MAX_PARALLEL_WRITES, max(1, len(tables)))) as pool:
            futures = {name: pool.submit(build, name) for name in tables}
            return {name: f.result() for name, f in futures.items()}

    def refresh(
        self,
        tables: Mapping[str, DataFrame],
        layouts: Mapping[str, Layout] | None = None,
        checks: Mapping[str, Callable[[DataFrame], None]] | None = None,
    ) -> DataFrame:
        """Write, check and publish several tables as one unit; returns (table_name, rows).

        Any failure (a strict cast, a key check) raises before the catalog
        changes, so every table keeps its previous version.
        """
        written = self.build(tables, layouts, checks)
        self.publish(written)
        return self.spark.createDataFrame([(n, v.rows) for n, v in written.items()], "table_name string, rows bigint")
