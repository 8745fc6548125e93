"""A crash-safe Parquet table that supports appends and upserts.

Overwriting in place loses the table if the job fails mid-write, and partitioning by experiment
creates millions of small files. Instead, each write goes to a new folder and is then committed by
a small versioned index file listing the table's folders. Files are never deleted. Only one writer
is supported at a time.

Large tables use standard Spark partitioning on a hash bucket of the key. Key lookups then scan
only the matching buckets, and compaction rewrites only the buckets affected by upserts.
"""

import json
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tellscope.errors import MissingInputError, UsageError
from tellscope.functions.text import quoted
from tellscope.operators.joins import join_lookup, latest_by_key, upsert_by_key
from tellscope.runtime import collect_bounded, union_all
from tellscope.sources import files

# Tiered compaction merges this many upserts of one tier into one of the next. Over n commits, a row
# is rewritten about log(n) times and a read scans about log(n) folders. Base data is not rewritten.
_FAN_IN = 8

# The partition column name encodes the bucket count, e.g. bucket_of_16.
_BUCKET_COLUMN_PREFIX = "bucket_of_"

# A delete upserts a tombstone row with this column set.
_DELETED_COLUMN = "_deleted"


@dataclass(frozen=True)
class _Index:
    keys: list[str]
    sequence_by: str | None
    version: int = 0
    schema: dict | None = None
    base: list[str] = field(default_factory=list)
    upserts: list[str] = field(default_factory=list)
    tiers: dict[str, int] = field(default_factory=dict)
    last_batch: int | None = None


class KeyedTable:
    """A table at `path` that supports upserts by `keys`. A key may have multiple rows.

    An upsert replaces all rows for each incoming key. With `sequence_by`, the rows with the highest
    value of that column per key are kept instead, regardless of write order. With `buckets`, writes
    are partitioned by a hash of the keys. All three settings are fixed by the first commit, so
    readers need only the path.

    Streaming writes can pass a `batch_id`, which `has_batch` uses to detect replayed micro-batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = ("experiment",),
        sequence_by: str | None = None,
        buckets: int | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self._empty = _Index(
            list(keys), sequence_by, schema=_bucket_only_schema(buckets)
        )

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._index().version > 0

    def has_batch(self, batch_id: int) -> bool:
        """Return whether this micro-batch has already been committed."""
        last_batch_id = self._index().last_batch
        # Spark replays only the last batch; skipping earlier IDs would silently drop new rows.
        if last_batch_id is not None and batch_id < last_batch_id:
            raise UsageError(
                f"{self.path} is ahead of the stream; its progress folder was lost"
            )
        return batch_id == last_batch_id

    def read(self) -> DataFrame:
        """Return the current snapshot. Later commits do not affect the result."""
        return self._rows(self._saved_index())

    def read_keys(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows whose keys are in `keys_df`, scanning only the matching buckets."""
        index = self._saved_index()
        schema = StructType.fromJson(index.schema)
        keys_df = keys_df.select(
            [F.col(key).cast(schema[key].dataType) for key in index.keys]
        )
        bucket_filter = None
        if buckets := _get_num_buckets(index):
            bucket_ids = collect_bounded(
                keys_df.select(_bucket_id_expr(index)).distinct(), buckets, "buckets"
            )
            bucket_filter = F.col(f"{_BUCKET_COLUMN_PREFIX}{buckets}").isin(
                [bucket_id for (bucket_id,) in bucket_ids]
            )
        df = self._rows(index, bucket_filter)
        matched_df = join_lookup(df, keys_df.distinct(), index.keys, "left_semi")
        return matched_df.select(*map(quoted, df.columns))

    def declare(self, schema: StructType) -> None:
        """Merge `schema` into the table schema so its columns can be read before they have data."""
        index = self._index()
        merged_schema = self._widened(index, schema).jsonValue()
        if merged_schema != index.schema:
            self._publish(
                replace(index, version=index.version + 1, schema=merged_schema)
            )

    def overwrite(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Replace the table contents with `df`."""
        index = self._index()
        empty_index = replace(
            index,
            schema=_bucket_only_schema(_get_num_buckets(index)),
            base=[],
            upserts=[],
        )
        self._save(df, empty_index, "base", batch_id)

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append `df` to the existing rows, compacting any pending upserts."""
        index = self._index()
        if index.upserts:
            merged_df, index = self._apply_upserts(index)
            df = union_all([merged_df, df])
        self._save(df, index, "base", batch_id)

    def insert(self, df: DataFrame) -> None:
        """Insert rows without rewriting base data. Their keys must not already be in the table."""
        if self._index().upserts:
            self.upsert(df)
        else:
            self.append(df)

    def delete(self, keys_df: DataFrame) -> None:
        """Delete all rows whose keys are in `keys_df`, writing only tombstones."""
        index = self._saved_index()
        tombstones_df = keys_df.select(*index.keys, *filter(None, [index.sequence_by]))
        self.upsert(tombstones_df.withColumn(_DELETED_COLUMN, F.lit(True)))

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Upsert `df` by key without rewriting base data."""
        index = self._index()
        retained, tier = index.upserts, 0
        while (
            sum(index.tiers.get(folder, 0) == tier for folder in retained)
            >= _FAN_IN - 1
        ):
            retained, tier = retained[: 1 - _FAN_IN], tier + 1
        if tier:
            previous_dfs = [
                self._scan(index, folder) for folder in index.upserts[len(retained) :]
            ]
            df = _merge(index, [], [*previous_dfs, df])
        is_initial_load = not (index.base or index.upserts or index.sequence_by)
        layer = "base" if is_initial_load else "upserts"
        self._save(df, replace(index, upserts=retained), layer, batch_id, tier)

    def compact(self) -> None:
        """Rewrite the buckets affected by upserts so that reads no longer need a merge."""
        if (index := self._index()).upserts:
            self._save(*self._apply_upserts(index), "base", None)

    def _apply_upserts(self, index: _Index) -> tuple[DataFrame, _Index]:
        """Return the merged rows of buckets with upserts, and an index of the remaining buckets."""
        affected_buckets = {
            part.partition("/")[2] for part in self._parts(index, index.upserts)
        }
        base_parts = self._parts(index, index.base)
        stale = [
            part for part in base_parts if part.partition("/")[2] in affected_buckets
        ]
        retained = [
            part
            for part in base_parts
            if part.partition("/")[2] not in affected_buckets
        ]
        return self._rows(replace(index, base=stale)), replace(
            index, base=retained, upserts=[]
        )

    def _parts(self, index: _Index, folders: list[str]) -> list[str]:
        """Expand commit folders into their partition folders if the table is bucketed."""
        parts = []
        for folder in folders:
            if "/" in folder or not _get_num_buckets(index):
                parts.append(folder)
            else:
                names = files.list_matches(
                    self.spark, f"{self.path}/{folder}", f"{_BUCKET_COLUMN_PREFIX}*"
                )
                parts += [f"{folder}/{name}" for name in names]
        return parts

    def _rows(self, index: _Index, inside: Column | None = None) -> DataFrame:
        needs_base = index.base or not index.upserts
        base_dfs = [self._scan(index, *index.base, inside=inside)] if needs_base else []
        upsert_dfs = [
            self._scan(index, folder, inside=inside) for folder in index.upserts
        ]
        df = _merge(index, base_dfs, upsert_dfs)
        return (
            df.filter(F.isnull(_DELETED_COLUMN)).drop(_DELETED_COLUMN)
            if _DELETED_COLUMN in df.columns
            else df
        )

    def _scan(
        self, index: _Index, *folders: str, inside: Column | None = None
    ) -> DataFrame:
        def read_parquet(subfolders: Iterable[str], **options) -> DataFrame:
            reader = self.spark.read.schema(StructType.fromJson(index.schema)).options(
                **options
            )
            return reader.parquet(*[f"{self.path}/{folder}" for folder in subfolders])

        if not _get_num_buckets(index):
            return read_parquet(folders)
        commits = groupby(folders, lambda folder: folder.partition("/")[0])
        scans = [
            read_parquet(parts, basePath=f"{self.path}/{commit}")
            for commit, parts in commits
        ]
        df = union_all(scans or [read_parquet([])])
        df = df if inside is None else df.filter(inside)
        return df.drop(f"{_BUCKET_COLUMN_PREFIX}{_get_num_buckets(index)}")

    def _save(
        self,
        df: DataFrame,
        index: _Index,
        layer: str,
        batch_id: int | None,
        tier: int = 0,
    ) -> None:
        version = index.version + 1
        folder = f"save-{version:08d}-{uuid.uuid4().hex[:8]}"
        schema = self._widened(index, df.schema)
        partition_cols = (
            {
                f"{_BUCKET_COLUMN_PREFIX}{_get_num_buckets(index)}": _bucket_id_expr(
                    index
                )
            }
            if _get_num_buckets(index)
            else {}
        )
        df.withColumns(partition_cols).write.partitionBy(*partition_cols).parquet(
            f"{self.path}/{folder}"
        )
        new_index = replace(
            index,
            version=version,
            schema=schema.jsonValue(),
            tiers={name: index.tiers.get(name, 0) for name in index.upserts}
            | {folder: tier},
            last_batch=index.last_batch if batch_id is None else batch_id,
            **{layer: [*getattr(index, layer), folder]},
        )
        self._publish(new_index)

    def _publish(self, index: _Index) -> None:
        content = json.dumps(asdict(index)).encode()
        files.write_bytes_atomic(
            self.spark, f"{self.path}/_index/{index.version:08d}.json", content
        )

    def _widened(self, index: _Index, incoming_schema: StructType) -> StructType:
        """Return the stored schema with new columns appended, raising on a type mismatch."""
        schema = StructType.fromJson(index.schema) if index.schema else StructType()
        for column in incoming_schema:
            if column.name not in schema.names:
                schema.add(column)
            elif schema[column.name].simpleString() != column.simpleString():
                raise TypeError(
                    f"{self.path} holds {schema[column.name]}, but got {column}"
                )
        return schema

    def _saved_index(self) -> _Index:
        index = self._index()
        if not index.version:
            raise MissingInputError(f"nothing has been saved in {self.path}")
        return index

    def _index(self) -> _Index:
        name = files.find_last_match(self.spark, f"{self.path}/_index", "*.json")
        if name is None:
            return self._empty
        return _Index(
            **json.loads(files.read_bytes(self.spark, f"{self.path}/_index/{name}"))
        )


def _bucket_only_schema(buckets: int | None) -> dict | None:
    return (
        StructType().add(f"{_BUCKET_COLUMN_PREFIX}{buckets}", "long").jsonValue()
        if buckets
        else None
    )


def _get_num_buckets(index: _Index) -> int:
    """Return the bucket count, or 0 if unbucketed. The partition column is first in the schema."""
    first_col = index.schema["fields"][0]["name"] if index.schema else ""
    return (
        int(first_col.removeprefix(_BUCKET_COLUMN_PREFIX))
        if first_col.startswith(_BUCKET_COLUMN_PREFIX)
        else 0
    )


def _bucket_id_expr(index: _Index) -> Column:
    return F.pmod(F.xxhash64(*index.keys), F.lit(_get_num_buckets(index)))


def _merge(
    index: _Index, base_dfs: list[DataFrame], upsert_dfs: list[DataFrame]
) -> DataFrame:
    if not upsert_dfs:
        return base_dfs[0]
    if index.sequence_by:
        changed_df = union_all(upsert_dfs) if base_dfs else None
        return latest_by_key(
            union_all(base_dfs + upsert_dfs), index.keys, index.sequence_by, changed_df
        )
    updates_df = upsert_dfs[0]
    if len(upsert_dfs) > 1:
        versioned_df = union_all(
            df.withColumn("_save", F.lit(n)) for n, df in enumerate(upsert_dfs)
        )
        updates_df = latest_by_key(versioned_df, index.keys, "_save").drop("_save")
    return (
        upsert_by_key(base_dfs[0], updates_df, index.keys) if base_dfs else updates_df
    )
