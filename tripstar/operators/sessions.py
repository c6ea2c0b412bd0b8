"""Activity sessions: bursts of events per key separated by quiet gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstar.functions.timeparts import epoch_micros, truncate


def _gap_at_least(later, earlier, gap_micros: int):
    return epoch_micros(later) - epoch_micros(earlier) >= F.lit(gap_micros)


def activity_sessions(events: DataFrame, key: str, ts: str, gap_minutes: int = 30,
                      joins_at_gap: bool = False) -> DataFrame:
    """Group each key's events into sessions; a gap of ``gap_minutes`` or more splits them.

    With ``joins_at_gap``, only a longer gap does.

    Output per session: the key, ``session_start`` (first event),
    ``session_end`` (last event + gap) and ``trips`` (events in it).

    Two levels keep every task bounded even when one key holds a third of all
    events: sessions are first cut inside (key, hour) buckets with ``lag``,
    then the bucket pieces (at most a few per hour) are chained per key, a piece
    joining the previous one when it starts less than the gap after the
    previous piece's last event.
    """
    gap = gap_minutes * 60 * 1_000_000 + int(joins_at_gap)
    e = events.where(F.col(key).isNotNull() & F.col(ts).isNotNull()) \
        .withColumn("_bucket", truncate(ts, "hour"))
    w = Window.partitionBy(key, "_bucket").orderBy(ts)
    prev = F.lag(ts).over(w)
    e = e.withColumn("_new", F.when(prev.isNull() | _gap_at_least(F.col(ts), prev, gap), 1).otherwise(0))
    e = e.withColumn("_piece", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    pieces = e.groupBy(key, "_bucket", "_piece").agg(F.min(ts).alias("_start"), F.max(ts).alias("_last"),
                                                     F.count(F.lit(1)).alias("_n"))
    w2 = Window.partitionBy(key).orderBy("_start")
    prev_last = F.lag("_last").over(w2)
    pieces = pieces.withColumn("_new", F.when(prev_last.isNull() | _gap_at_least(F.col("_start"), prev_last, gap),
                                              1).otherwise(0))
    pieces = pieces.withColumn("_session", F.sum("_new").over(w2.rowsBetween(Window.unboundedPreceding,
                                                                             Window.currentRow)))
    return (pieces.groupBy(key, "_session")
            .agg(F.min("_start").alias("session_start"), F.max("_last").alias("_end"),
                 F.sum("_n").cast("long").alias("trips"))
            .select(key, "session_start",
                    (F.col("_end") + F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")).alias("session_end"),
                    "trips"))
