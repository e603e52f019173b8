"""The listing change feed: de-duplication, ordering and merging into the current listings.

A change is identified by ``change_id``; redelivered copies agree in every
column but ``received_at``.  Per listing, the *deciding* change is the one with
the latest ``changed_at``, ties going to the larger ``change_id``; arrival
order never matters.

The current listings are the snapshot with the deciding changes applied.  Each
batch of changes appends its own deciding changes to one Parquet table, and
reading picks the deciding ones among all of them.  A batch applied twice only
adds equal rows, and a failed append adds none, so any batches in any order,
with stops and repeats, give the same listings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.sources.tables import ROW_IMAGE_COLUMNS, read_if_exists


def dedupe_changes(changes: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``change_id``: the earliest-received copy, ``first_received_at`` and ``n_copies``.

    Copies are expected to agree; when a redelivered copy differs (a gap
    filled in or lost in transit), the first arrival decides, which is also
    what a consumer reading the feed in arrival order would have applied.
    Rows equal in (change_id, received_at) are exact copies, so the choice is
    deterministic.  One aggregate keyed by change_id, partially combined
    before the shuffle.  ``columns`` limits the carried values to what the
    caller needs, so the scan reads only those.
    """
    values = [c for c in ["listing_id", "op", "changed_at", *ROW_IMAGE_COLUMNS] if columns is None or c in columns]
    first = F.min_by(F.struct(*[F.col(c) for c in values]), F.col("received_at"))
    return (changes.groupBy("change_id")
            .agg(first.alias("_first"), F.min("received_at").alias("first_received_at"),
                 F.count(F.lit(1)).alias("n_copies"))
            .select("change_id", *[F.col(f"_first.{c}").alias(c) for c in values], "first_received_at",
                    "n_copies"))


def arrival_rank(received: Column) -> Column:
    """Microseconds before the epoch: larger for an earlier arrival (wall clock, no time zone)."""
    return -F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), received)


def change_order(prefix: str = "") -> Column:
    """Sortable (changed_at, change_id) pair: the later change compares greater."""
    return F.struct(F.col(f"{prefix}changed_at").alias("changed_at"), F.col(f"{prefix}change_id").alias("change_id"))


def deciding_changes(distinct_changes: DataFrame) -> DataFrame:
    """Per listing, the deciding change among de-duplicated changes.

    Returns ``listing_id, change_id, op, changed_at, first_received_at`` and the
    row image.  A ``max`` over a struct led by (changed_at, change_id, earlier
    arrival) picks it in one aggregate with map-side partial aggregation, so a
    listing changed many times is reduced before the shuffle.
    """
    image = F.struct(F.col("changed_at"), F.col("change_id"), arrival_rank(F.col("first_received_at")).alias("_arr"),
                     F.col("first_received_at"), F.col("op"), *[F.col(c) for c in ROW_IMAGE_COLUMNS])
    latest = distinct_changes.groupBy("listing_id").agg(F.max(image).alias("d"))
    return latest.select("listing_id", "d.change_id", "d.op", "d.changed_at", "d.first_received_at",
                         *[F.col(f"d.{c}").alias(c) for c in ROW_IMAGE_COLUMNS])


def record_changes(changes: DataFrame, path: str) -> None:
    """Append the deciding changes of a batch (copies allowed, any order) to the table at ``path``."""
    deciding_changes(dedupe_changes(changes)).write.mode("append").parquet(path)


def recorded_changes(spark: SparkSession, path: str) -> DataFrame | None:
    """Per listing, the deciding change among all recorded at ``path``; None before the first.

    Written to a new path, the result can take the place of a table that has grown over many batches.
    """
    recorded = read_if_exists(spark, path)
    return None if recorded is None else deciding_changes(recorded)


def with_changes(snapshot: DataFrame, decided: DataFrame | None) -> DataFrame:
    """The snapshot's listings, each once, with one deciding change per listing applied.

    Deletes remove a listing, upserts replace its row image or add it; the
    broker stays that of the snapshot.  ``last_changed_at`` is NULL for
    listings without a change.
    """
    base = snapshot.dropDuplicates(["listing_id"])
    if decided is None:
        return base.select("listing_id", "broker_id", *ROW_IMAGE_COLUMNS, F.lit(None).cast("timestamp_ntz").alias("last_changed_at"))
    s, d = base.alias("s"), decided.alias("d")
    joined = s.join(d, F.col("s.listing_id") == F.col("d.listing_id"), "full_outer")
    changed = F.col("d.listing_id").isNotNull()
    kept = joined.where(~changed | (F.col("d.op") == "upsert"))
    return kept.select(F.coalesce("d.listing_id", "s.listing_id").alias("listing_id"), F.col("s.broker_id").alias("broker_id"),
                       *[F.when(changed, F.col(f"d.{c}")).otherwise(F.col(f"s.{c}")).alias(c) for c in ROW_IMAGE_COLUMNS],
                       F.when(changed, F.col("d.changed_at")).alias("last_changed_at"))
