"""Upsert rows by key into a Parquet table without rewriting or shuffling the table."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordersieve.functions.columns import isin_integers
from ordersieve.operators.dedup import keep_highest
from ordersieve.sources.buckets import BucketedStore
from ordersieve.sources.committed import AppendTable, VersionedTable
from ordersieve.sources.tables import estimated_bytes, extended, join_path
from ordersieve.sources.workspace import staged

_KEY_HASH = "key_hash"

_MAX_LOOKUP_KEYS = 1000
"""Maximum batch size for which keys are pushed down as a filter to prune buckets and row groups."""


class KeyedTable:
    """A merge-on-read table with one row per key, stored as a base snapshot plus numbered change batches.

    Each batch writes only its changed rows, commits atomically, and is skipped if replayed.
    The base and the batches share the same hash bucketing on the key, so only incoming rows are shuffled.

    Batches are compacted into a new base once there are at least ``fold_after`` of them and they total at least 10% of
    the base size. This keeps reads cheap and the compaction cost proportional to the volume of changes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        fold_after: int = 32,
    ):
        self.schema = schema
        self.keys = list(keys)
        self._fold_after = fold_after
        base_schema = extended(schema, f"{_KEY_HASH} long")
        changes_schema = StructType(list(base_schema)).add("replaced", schema)
        self._buckets = BucketedStore(spark, path, base_schema, _KEY_HASH)
        self._base = VersionedTable(
            spark, join_path(path, "base"), base_schema, write=self._buckets.write
        )
        self._changes = AppendTable(
            spark, join_path(path, "changes"), changes_schema, write=self._buckets.write
        )

    def load(self, batch_id: int, df: DataFrame) -> bool:
        """Overwrite the table as of this batch. Keys must be unique. Return False if the base is already that recent."""
        return self._base.replace(batch_id, self._buckets.deal(self._hashed(df)))

    def upsert(self, batch_id: int, df: DataFrame) -> bool:
        """Upsert rows with unique keys without reading the table. Return False if the batch is already committed."""
        bucketed_df = self._buckets.deal(self._hashed(df))
        return self._add(
            batch_id, bucketed_df.withColumn("replaced", F.lit(None).cast(self.schema))
        )

    def merge(
        self,
        batch_id: int,
        df: DataFrame,
        update_condition: Callable[[Column, Column], Column],
    ) -> bool:
        """Like ``upsert``, but update a matched row only if ``update_condition(source, target)`` holds.

        Both rows are passed as structs. Replaced rows are recorded for ``net_changes``.
        """
        if self._changes.has(batch_id):
            return False
        if self._base.version() is None and self.last_batch() is None:
            return self.upsert(batch_id, df)
        with staged(df.select(*self.schema.names)) as source_df:
            should_upsert = F.isnull("replaced") | update_condition(
                F.struct(*self.schema.names), F.col("replaced")
            )
            return self._add(batch_id, self.look_up(source_df).where(should_upsert))

    def look_up(self, df: DataFrame) -> DataFrame:
        """Add a ``replaced`` column holding the stored row with the same key, or null if there is no match."""
        source_df, versions_df = self._hashed(df), self._layers(
            self._unfolded_batches(), with_base=True
        )
        key_hashes = [
            key_hash
            for (key_hash,) in source_df.select(_KEY_HASH).take(_MAX_LOOKUP_KEYS + 1)
        ]
        if len(key_hashes) <= _MAX_LOOKUP_KEYS:
            versions_df = versions_df.where(isin_integers(_KEY_HASH, key_hashes))
        source_df = self._buckets.deal(source_df)
        return self._join(
            source_df, self._newest(self._join(versions_df, source_df, "semi")), "left"
        )

    def last_batch(self) -> int | None:
        """Return the highest upserted or merged batch ID, or None if there is none."""
        return self._changes.latest()

    def net_changes(self, batch_id: int) -> DataFrame:
        """Return the rows written by a merge (``sign`` 1) and the rows they replaced (``sign`` -1)."""
        changes_df = self._changes.read([batch_id])
        upserted_df = changes_df.select(*self.schema.names, F.lit(1).alias("sign"))
        return upserted_df.union(
            changes_df.where("replaced IS NOT NULL").select("replaced.*", F.lit(-1))
        )

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        return self._current(self._unfolded_batches()).drop(_KEY_HASH)

    def fold(self) -> None:
        """Compact the table into a new base. Earlier bases and batches are no longer read and may be expired."""
        if batch_ids := self._unfolded_batches():
            self._base.replace(max(batch_ids), self._current(batch_ids))

    def _add(self, batch_id: int, changes_df: DataFrame) -> bool:
        added = self._changes.add(batch_id, changes_df)
        if self._is_worth_folding(self._unfolded_batches()):
            self.fold()
        return added

    def _is_worth_folding(self, batch_ids: Sequence[int]) -> bool:
        if len(batch_ids) < self._fold_after:
            return False
        return (
            estimated_bytes(self._changes.read(batch_ids).drop("replaced"))
            >= estimated_bytes(self._base.read()) / 10
        )

    def _unfolded_batches(self) -> list[int]:
        base_version = self._base.version()
        started_ids = map(int, self._changes.started_loads())
        return [
            batch_id
            for batch_id in started_ids
            if (base_version is None or batch_id > base_version)
            and self._changes.has(batch_id)
        ]

    def _current(self, batch_ids: Sequence[int]) -> DataFrame:
        if not batch_ids:
            return self._base.read()
        changes_df = self._newest(self._layers(batch_ids, with_base=False))
        if self._base.version() is None:
            return changes_df
        return self._join(
            self._layers([], with_base=True).drop("layer"), changes_df, "anti"
        ).unionByName(changes_df)

    def _layers(self, batch_ids: Sequence[int], *, with_base: bool) -> DataFrame:
        """Read row versions tagged with ``layer`` (higher is newer). A base ranks just above its last batch."""
        layer_paths = {
            2 * batch_id: self._changes.folder(batch_id) for batch_id in batch_ids
        }
        if with_base and (base_version := self._base.version()) is not None:
            layer_paths[2 * base_version + 1] = self._base.versions.folder(base_version)
        return self._buckets.read(layer_paths, "layer")

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        return keep_highest(versions_df, [_KEY_HASH, *self.keys], ["layer"]).drop(
            "layer"
        )

    def _hashed(self, df: DataFrame) -> DataFrame:
        return df.to(self.schema.toNullable()).withColumn(
            _KEY_HASH, F.xxhash64(*self.keys)
        )

    def _join(self, left_df: DataFrame, right_df: DataFrame, how: str) -> DataFrame:
        """Perform a null-safe bucketed join, exposing the right row as the ``replaced`` struct."""
        right_df = right_df.select(
            F.col(_KEY_HASH).alias("_other_hash"),
            F.struct(*self.schema.names).alias("replaced"),
        )
        right_key = F.struct(*(F.col("replaced")[key].alias(key) for key in self.keys))
        # An equality predicate would make these columns join keys, causing Spark to shuffle both sides on them.
        keys_match = F.array_contains(F.array(right_key), F.struct(*self.keys))
        join_condition = (F.col(_KEY_HASH) == F.col("_other_hash")) & keys_match
        return left_df.join(right_df.hint("shuffle_hash"), join_condition, how).drop(
            "_other_hash"
        )
