"""Path-based keyed tables with upserts and deletes, on plain Parquet.

A :class:`KeyedTable` deals its rows into parts by a hash of the key. A change writes
new folders only for the parts that hold one of its keys, below a version folder
``v00000007``; a small list in that folder then names the current folder of every part.
The list is what commits the change: readers follow the newest one, so a job that stops
part-way leaves files that nobody reads, and the next run writes its own. That makes
every write all-or-nothing and every rerun of the same load idempotent.

A change never shuffles the stored rows: the batch is first reduced to one row per key,
and the stored rows of the touched parts are filtered by its keys.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Parts of a new table. A part should hold some gigabytes at most; an existing table keeps its number.
PARTS = 16
LIST_FILE = "_parts.json"

_INTEGRAL_RANGE = {
    T.ByteType: (-(2**7), 2**7 - 1),
    T.ShortType: (-(2**15), 2**15 - 1),
    T.IntegerType: (-(2**31), 2**31 - 1),
    T.LongType: (-(2**63), 2**63 - 1),
}


def conform_schema(df: DataFrame, schema: T.StructType, not_null: Sequence[str] = ()) -> DataFrame:
    """Select ``schema``'s columns by name and convert them to its types.

    Doubles narrow to the nearest float (NaN stays NaN); numbers narrowing into an
    integral type are truncated toward zero and raise when out of range; a NULL in
    a ``not_null`` column raises. Errors surface when the rows are computed.
    """
    out = []
    for field in schema.fields:
        value = F.col(f"`{field.name}`")
        source = df.schema[field.name].dataType
        bounds = _INTEGRAL_RANGE.get(type(field.dataType))
        if bounds is not None and not isinstance(source, type(field.dataType)):
            lo, hi = bounds
            in_range = value.isNull() | ((value >= F.lit(lo)) & (value <= F.lit(hi)))
            value = F.when(in_range, value.cast(field.dataType)).otherwise(
                F.raise_error(F.lit(f"{field.name} out of range for {field.dataType.simpleString()}"))
            )
        elif source != field.dataType:
            value = value.cast(field.dataType)
        out.append(value.alias(field.name))
    for name in not_null:  # a filter, since Spark skips the checks of columns that nobody reads
        missing = F.raise_error(F.lit(f"NULL {name}")).cast("boolean")
        df = df.where(F.when(F.col(f"`{name}`").isNull(), missing).otherwise(True))
    return df.select(*out)


def reduce_to_key(df: DataFrame, key: Sequence[str], order_by: Sequence[str | Column] | None = None) -> DataFrame:
    """One row per key: the row with the largest ``order_by`` value, else the largest row.

    Written as an aggregate so partial aggregation combines a hot key's rows on
    the map side instead of sending them all to one task.
    """
    cols = [c for c in df.columns]
    row = F.struct(*[F.col(f"`{c}`") for c in cols])
    if order_by:
        order = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order_by])
        best = F.max_by(row, order)
    else:
        best = F.max(row)
    return df.groupBy(*key).agg(best.alias("_row")).select("_row.*")


class KeyedTable:
    """A keyed table stored as committed versions of its parts under ``path``."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: Sequence[str], parts: int = PARTS):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.key = list(key)
        self.parts = parts
        self._written: set[int] = set()

    # -- files ---------------------------------------------------------------
    def _fs_path(self, path: str):
        p = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def _folders(self, path: str) -> list[str]:
        fs, root = self._fs_path(path)
        return [s.getPath().getName() for s in fs.listStatus(root) if s.isDirectory()] if fs.exists(root) else []

    def _versions(self) -> list[int]:
        return sorted(int(name[1:]) for name in self._folders(self.path) if name[:1] == "v" and name[1:].isdigit())

    def _version_path(self, version: int) -> str:
        return f"{self.path}/v{version:08d}"

    def _read_list(self, version: int) -> dict | None:
        """A version's list, or None if it is missing or was not written to its end."""
        fs, p = self._fs_path(f"{self._version_path(version)}/{LIST_FILE}")
        if not fs.exists(p):
            return None
        stream = fs.open(p)
        try:
            found = json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        except ValueError:
            return None
        finally:
            stream.close()
        return found | {"version": version, "folders": {int(part): v for part, v in found["folders"].items()}}

    def _current(self) -> dict | None:
        return next((found for v in reversed(self._versions()) if (found := self._read_list(v))), None)

    # -- state ---------------------------------------------------------------
    def exists(self) -> bool:
        return self._current() is not None

    def version(self) -> int | None:
        """Newest committed version number, or None for a table that does not exist."""
        current = self._current()
        return current and current["version"]

    def unfinished(self) -> list[str]:
        """Version folders that a stopped job left uncommitted; readers ignore them."""
        return [self._version_path(v) for v in self._versions() if self._read_list(v) is None]

    def create_if_absent(self) -> bool:
        """Create the namespace folder and an empty table; False when it already exists."""
        if self.exists():
            return False
        self.overwrite(self.spark.createDataFrame([], self.schema))
        return True

    def read(self) -> DataFrame:
        current = self._current()
        if current is None:
            raise FileNotFoundError(f"no committed version in {self.path}")
        return self._read_parts(current["folders"])

    def read_near(self, keys: DataFrame) -> DataFrame:
        """The stored rows of all parts that hold one of ``keys``: a superset of the rows with these keys."""
        current = self._current()
        touched = self._touched(keys, current["parts"])
        return self._read_parts({p: v for p, v in current["folders"].items() if p in touched})

    def _touched(self, keys: DataFrame, parts: int) -> set[int]:
        return {r[0] for r in keys.select(self._part_of(parts)).distinct().collect()}  # a row per part at most

    def _read_parts(self, folders: Mapping[int, int]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        paths = [f"{self._version_path(v)}/_part={part}" for part, v in sorted(folders.items())]
        return self.spark.read.schema(self.schema).parquet(*paths)

    # -- writes --------------------------------------------------------------
    def _part_of(self, parts: int) -> Column:
        return F.pmod(F.xxhash64(*self.key), F.lit(parts)).cast("int")

    def _commit(self, rows: DataFrame, parts: int, untouched: Mapping[int, int]) -> int:
        """Write ``rows`` as the new folders of their parts; all other parts but the untouched are empty then."""
        version = max(self._versions(), default=0) + 1
        folder = self._version_path(version)
        rows.withColumn("_part", self._part_of(parts)).write.mode("errorifexists").partitionBy("_part").parquet(folder)
        self._written.add(version)
        new = {name.removeprefix("_part="): version for name in self._folders(folder) if name.startswith("_part=")}
        fs, p = self._fs_path(f"{folder}/{LIST_FILE}")
        out = fs.create(p, False)
        out.write(bytearray(json.dumps({"parts": parts, "folders": {**untouched, **new}}).encode()))
        out.close()
        return version

    def overwrite(self, df: DataFrame) -> int:
        """Write ``df`` as the whole table, converted to its schema; returns the version number."""
        rows = conform_schema(df, self.schema, not_null=self.key)
        return self._commit(rows.repartition(self._part_of(self.parts)), self.parts, {})

    def upsert(
        self,
        batch: DataFrame,
        order_by: Sequence[str | Column] | None = None,
        removed: DataFrame | None = None,
    ) -> int:
        """Apply ``batch`` by key, drop the keys in ``removed``, and commit both as one version.

        Without ``order_by`` a batch row replaces the stored row of its key whole,
        NULLs included; within the batch the largest row of a key wins. With
        ``order_by`` the stored row and the batch rows of a key compete, and the one
        with the largest order value wins, so an older change never replaces a newer one.
        A key in both inputs is replaced. Only parts that hold one of the keys are written.
        """
        current = self._current()
        if current is None:
            raise FileNotFoundError(f"no committed version in {self.path}")
        batch = conform_schema(batch, self.schema, not_null=self.key)
        batch = reduce_to_key(batch, self.key, order_by).persist(StorageLevel.MEMORY_AND_DISK)
        keys = batch.select(*self.key)
        if removed is not None:
            keys = keys.unionByName(removed.select(*self.key)).distinct().persist(StorageLevel.MEMORY_AND_DISK)
        try:
            parts = current["parts"]
            touched = self._touched(keys, parts)
            if not touched:
                return current["version"]
            stored = self._read_parts({p: v for p, v in current["folders"].items() if p in touched})
            kept = stored.join(keys, self.key, "left_anti")
            if order_by:
                rivals = stored.join(batch.select(*self.key), self.key, "left_semi")
                batch = reduce_to_key(rivals.unionByName(batch), self.key, order_by)
            untouched = {p: v for p, v in current["folders"].items() if p not in touched}
            return self._commit(kept.unionByName(batch.repartition(self._part_of(parts))), parts, untouched)
        finally:
            keys.unpersist()
            batch.unpersist()

    def delete(self, keys: DataFrame) -> int:
        """Drop the rows of ``keys``; unknown keys have no effect."""
        return self.upsert(self.spark.createDataFrame([], self.schema), removed=keys)

    def drop_replaced(self) -> None:
        """Remove the folders that this object wrote and that later versions replaced.

        For long series of writes, once no DataFrame reads an earlier version any more.
        """
        current = self._current()
        used = {(v, f"_part={part}") for part, v in current["folders"].items()}
        for version in self._written - {current["version"]}:
            path = self._version_path(version)
            names = self._folders(path)
            replaced = [name for name in names if (version, name) not in used]
            if len(replaced) == len(names):
                replaced = [""]  # nothing of this version is left, so its list goes as well
                self._written = self._written - {version}
            for name in replaced:
                fs, p = self._fs_path(f"{path}/{name}".rstrip("/"))
                fs.delete(p, True)


def connector_scan(spark: SparkSession, fmt: str, **options: str) -> DataFrame:
    """Full scan of a table behind a Spark data source, e.g. a keyed wide-column store's connector.

    ``options`` are the connector's own (table and keyspace names, hosts); the
    scan is lazy, so filters and projections are offered to the source for pushdown.
    """
    return spark.read.format(fmt).options(**options).load()


def connector_append(df: DataFrame, fmt: str, **options: str) -> None:
    """Append rows through a connector; a store with a primary key turns the append into an upsert by key."""
    df.write.format(fmt).mode("append").options(**options).save()
