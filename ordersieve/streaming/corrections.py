"""Streaming jobs that process order corrections."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ordersieve.operators.alignment import align_schema
from ordersieve.operators.intervals import join_points_to_intervals
from ordersieve.operators.joins import prune_to_matching_keys
from ordersieve.operators.upserts import KeyedTable
from ordersieve.orders import ARRIVAL_SCHEMA, ORDER_SCHEMA, is_invalid, read_arrivals
from ordersieve.plans.corrections import get_latest_corrections
from ordersieve.session import run_concurrently
from ordersieve.sources.sinks import append
from ordersieve.sources.tables import extended, join_path, read_table, union_by_name
from ordersieve.sources.workspace import Scratch, resolve_output_path, scratch_space
from ordersieve.streaming.replay import DEFAULT_DELIVERY_COUNT, replay
from ordersieve.streaming.runner import start_query

CORRECTION_COLUMNS = "correction_id long, is_cancel boolean, corrected_at timestamp_ntz"


class LatestCorrections:
    """Upserts each order's latest correction, valid or not. Cancellations stay as tombstones to block stale updates."""

    def __init__(self, spark: SparkSession, root: str):
        schema = extended(ORDER_SCHEMA, CORRECTION_COLUMNS)
        self.root = root
        self.latest = KeyedTable(spark, join_path(root, "latest"), schema, ["order_id"])

    def start(
        self, corrections_df: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        latest_df = get_latest_corrections(
            align_schema(corrections_df, self.latest.schema)
        )
        return [start_query(latest_df, self.root, "latest", self.latest.upsert, every)]


class QuarantineCorrectionMatcher:
    """Joins each quarantined order record to the corrections received within the following ``window_days``.

    Spark's stream-stream outer join would emit an unmatched entry only after the watermark passes it, and would drop
    data that arrives later. This job writes each entry as unmatched immediately and soft-deletes that row on the first
    match. Events from both streams are stored in partitions spanning ``window_days`` each, so a batch reads only its
    own and adjacent partitions, regardless of which stream is ahead.
    """

    def __init__(self, spark: SparkSession, root: str, window_days: int = 3):
        key_schema = StructType.fromDDL(
            "order_id long, quarantined_at timestamp_ntz, correction_id long"
        )
        schema = extended(key_schema, "answered_at timestamp_ntz, withdrawn boolean")
        self.root = root
        self._answers = KeyedTable(
            spark, join_path(root, "answers"), schema, key_schema.names
        )
        self._wait_days = window_days

    def start(
        self, raw_df: DataFrame, corrections_df: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        quarantined_df = align_schema(raw_df, ARRIVAL_SCHEMA).where(
            is_invalid() & F.isnotnull("order_id")
        )
        events_df = union_by_name(
            [
                quarantined_df.select("order_id", "received_at"),
                corrections_df.select("order_id", "received_at", "correction_id"),
            ]
        )
        return [start_query(events_df, self.root, "answers", self._store, every)]

    def read(self) -> DataFrame:
        """Return a row per quarantine entry and matching correction; ``correction_id`` is null if there is no match."""
        return self._answers.read().where("NOT withdrawn").drop("withdrawn")

    def _store(self, batch_id: int, events_df: DataFrame) -> bool:
        period = F.floor(
            F.unix_date(F.col("received_at").cast("date")) / self._wait_days
        )
        with scratch_space(events_df.sparkSession) as scratch:
            batch_df = scratch.store(events_df.distinct().withColumn("period", period))
            periods = {
                period_id + offset
                for (period_id,) in batch_df.select("period").distinct().collect()
                for offset in (-1, 0, 1)
            }
            candidates_df = append(
                batch_df, join_path(self.root, "events"), "period"
            ).where(F.col("period").isin(periods))
            # Deduplicate, because a retried batch appends its events again.
            candidates_df = scratch.store(
                prune_to_matching_keys(candidates_df, batch_df, ["order_id"]).distinct()
            )
            joins = partial(self._pair, batch_df, candidates_df, scratch), partial(
                self._pair, candidates_df, batch_df, scratch
            )
            matches_df = union_by_name(run_concurrently(events_df.sparkSession, *joins))
            matches_and_tombstones_df = matches_df.selectExpr(
                "order_id",
                "quarantined_at",
                """stack(2,
                    correction_id, answered_at, false,
                    NULL, NULL, true
                ) AS (correction_id, answered_at, withdrawn)""",
            )
            unmatched_df = _select_quarantine_entries(batch_df).withColumn(
                "withdrawn", F.lit(False)
            )
            grouped_updates = union_by_name(
                [matches_and_tombstones_df, unmatched_df]
            ).groupBy(*self._answers.keys, "answered_at")
            self._answers.upsert(
                batch_id, grouped_updates.agg(F.max("withdrawn").alias("withdrawn"))
            )
        return True

    def _pair(
        self,
        quarantine_events_df: DataFrame,
        correction_events_df: DataFrame,
        scratch: Scratch,
    ) -> DataFrame:
        window_end = f"quarantined_at + INTERVAL {self._wait_days:d} DAYS"
        intervals_df = _select_quarantine_entries(quarantine_events_df).selectExpr(
            "order_id", "quarantined_at AS start", f"{window_end} AS end"
        )
        corrections_df = correction_events_df.selectExpr(
            "order_id", "correction_id", "received_at AS time"
        )
        matches_df = join_points_to_intervals(
            intervals_df,
            corrections_df.where("correction_id IS NOT NULL"),
            "order_id",
            scratch,
        )
        return matches_df.selectExpr(
            "order_id",
            "start AS quarantined_at",
            "correction_id",
            "time AS answered_at",
        )


def stream_latest_corrections(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    deliveries: int = DEFAULT_DELIVERY_COUNT,
) -> DataFrame:
    """Replay the corrections through ``LatestCorrections`` and return the final table."""
    job = LatestCorrections(
        spark, resolve_output_path(spark, output_root, "streams/latest_corrections")
    )
    replay(
        job,
        {"order_corrections": read_table(spark, data_dir, "order_corrections")},
        deliveries,
    )
    return job.latest.read()


def stream_quarantine_fix_matches(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    deliveries: int = DEFAULT_DELIVERY_COUNT,
) -> DataFrame:
    """Replay orders and corrections through ``QuarantineCorrectionMatcher``; return matched and unmatched entries."""
    job = QuarantineCorrectionMatcher(
        spark, resolve_output_path(spark, output_root, "streams/quarantine_answers")
    )
    corrections_df = read_table(spark, data_dir, "order_corrections")
    replay(
        job,
        {
            "orders_raw": read_arrivals(spark, data_dir),
            "order_corrections": corrections_df,
        },
        deliveries,
    )
    return job.read()


def _select_quarantine_entries(events_df: DataFrame) -> DataFrame:
    return events_df.where("correction_id IS NULL").selectExpr(
        "order_id", "received_at AS quarantined_at"
    )
