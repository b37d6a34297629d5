"""Fare segments kept current while leg rows stream in.

Tickets are complete before the stream starts; legs arrive in any order and
batch sizes, repeats included.  The batch definition keeps, per itinerary,
the leg with the lowest ``seq_num`` (then lowest fare) and aggregates those
kept legs.  A later leg can displace the kept one, so the choices made so far
are a table beside the totals, and each batch works out its *changes*:

1. The legs of the batch join the lowest fare of their itinerary (a table
   written once when the stream starts) and are reduced to the best one each.
2. Where that is better than the best one of all earlier batches, the leg is
   written to the table of kept legs, together with the one it displaces.
   Repeats and worse legs change nothing.
3. The displaced legs are taken out of the group totals of the previous batch
   and the new ones added, in a new version of the totals per batch id.  Fare
   sums are exact decimals, so a retraction cancels its insertion exactly.

Replaying a batch after a failure reads the same previous version and
rewrites the same new one, and of the kept legs it sees only those of earlier
batches, so nothing is counted twice.  Segments are read from the newest version:
groups with itineraries left, mean fare rounded half-up to cents, inside
the fare band.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from skyfare.functions.numbers import money_round_half_up
from skyfare.operators.legs import eligible_legs, lowest_fares
from skyfare.operators.segments import FARE_BAND_HIGH, FARE_BAND_LOW
from skyfare.schemas import SEGMENT_KEYS, SEGMENT_SCHEMA
from skyfare.sources.stage import stored
from skyfare.sources.tables import typed_legs
from skyfare.streaming.versions import newest_version, write_version

# Exact type of fare sums: a fare has at most six decimals.
FARE_SUM_TYPE = T.DecimalType(38, 8)

# A kept leg: the ordering fields first (seq_num missing, seq_num, fare missing,
# fare), then the remaining columns as tie-breakers, then the segment keys.
KEPT_FIELDS = [
    ("seq_missing", T.BooleanType()),
    ("seq_num", T.IntegerType()),
    ("fare_missing", T.BooleanType()),
    ("fare", T.DoubleType()),
    ("itinerary", T.StringType()),
    ("quarter", T.IntegerType()),
    ("rp_carrier", T.StringType()),
    ("fare_class", T.StringType()),
    ("passengers", T.IntegerType()),
    ("distance", T.DoubleType()),
    ("distance_group", T.IntegerType()),
    ("coupon_geo_type", T.IntegerType()),
]
KEPT_NAMES = [n for n, _ in KEPT_FIELDS]
_LEG = T.StructType([T.StructField(n, t, True) for n, t in KEPT_FIELDS])
KEPT_SCHEMA = T.StructType([
    T.StructField("itin_id", T.LongType()), T.StructField("old", _LEG), T.StructField("leg", _LEG), T.StructField("version", T.LongType()),
])


def best_legs(legs: DataFrame, fares: DataFrame) -> DataFrame:
    """The best leg of every itinerary among raw leg rows, as ``leg``."""
    with_fare = eligible_legs(typed_legs(legs)).join(fares, "itin_id", "left")
    fields = with_fare.withColumns({"seq_missing": F.col("seq_num").isNull(), "fare_missing": F.col("fare").isNull()})
    return fields.groupBy("itin_id").agg(F.min(F.struct(*KEPT_NAMES)).alias("leg"))


def better_legs(found: DataFrame, kept: DataFrame) -> DataFrame:
    """Itineraries whose leg in ``found`` is better than all they have in ``kept``, with that one as ``old``."""
    both = found.select("itin_id", "leg", F.lit(True).alias("new")).union(kept.select("itin_id", "leg", F.lit(False)))
    best = both.groupBy("itin_id").agg(
        F.min(F.when(~F.col("new"), F.col("leg"))).alias("old"), F.min(F.when(F.col("new"), F.col("leg"))).alias("leg"))
    return best.where(F.col("leg").isNotNull() & (F.col("old").isNull() | (F.col("leg") < F.col("old"))))


def _changes(better: DataFrame) -> DataFrame:
    """Displaced legs with ``sign`` -1 and new ones with 1."""
    signed = F.array(*[F.struct(F.lit(sign).alias("sign"), F.col(leg).alias("leg")) for sign, leg in ((-1, "old"), (1, "leg"))])
    return better.select(F.explode(signed).alias("c")).where("c.leg IS NOT NULL").select("c.sign", "c.leg.*")


TOTALS = {"passengers": "long", "passenger_rows": "long", "fare_sum": FARE_SUM_TYPE, "fares": "long", "itineraries": "long"}


def _leg_totals(changes: DataFrame) -> DataFrame:
    """What each changed leg adds to the totals of its group."""
    s = F.col("sign")
    has_passengers, has_fare = F.col("passengers").isNotNull(), F.col("fare").isNotNull()
    adds = {
        "passengers": F.when(has_passengers, s * F.col("passengers")),
        "passenger_rows": F.when(has_passengers, s),
        "fare_sum": F.when(has_fare, s.cast(FARE_SUM_TYPE) * F.col("fare").cast(FARE_SUM_TYPE)),
        "fares": F.when(has_fare, s),
        "itineraries": s,
    }
    return changes.select(*SEGMENT_KEYS, *[adds[c].cast(kind).alias(c) for c, kind in TOTALS.items()])


def merged_totals(previous: DataFrame | None, changes: DataFrame) -> DataFrame:
    """Group totals after the changes; both are added up by one aggregate, so they are shuffled once."""
    rows = _leg_totals(changes)
    if previous is not None:
        rows = previous.unionByName(rows)
    return rows.groupBy(*SEGMENT_KEYS).agg(*[F.sum(c).cast(kind).alias(c) for c, kind in TOTALS.items()])


def latest_totals(spark: SparkSession, totals_dir: str, before: int | None = None) -> DataFrame | None:
    """Newest version of the group totals (older than ``before`` if given)."""
    return newest_version(spark, totals_dir, before)


def start_segment_stream(legs_stream: DataFrame, tickets: DataFrame, out_dir: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Start maintaining segment totals under ``out_dir`` from a stream of raw legs."""
    spark = legs_stream.sparkSession
    # The static side is reduced once and stored, so micro-batches join a small
    # table instead of re-aggregating every ticket on each trigger.
    fares = stored(lowest_fares(tickets), f"{out_dir}/fares")
    totals_dir, kept_dir = f"{out_dir}/totals", f"{out_dir}/kept"

    # An empty table to begin with, so that the first batch is no special case.
    spark.createDataFrame([], KEPT_SCHEMA).write.mode("append").partitionBy("version").parquet(kept_dir)

    def apply_legs(legs: DataFrame, batch_id: int) -> None:
        kept = spark.read.schema(KEPT_SCHEMA).parquet(kept_dir)
        write_version(better_legs(best_legs(legs, fares), kept.where(F.col("version") < batch_id)), kept_dir, batch_id)
        changed = spark.read.schema(KEPT_SCHEMA).parquet(kept_dir).where(F.col("version") == batch_id)
        merged = merged_totals(latest_totals(spark, totals_dir, before=batch_id), _changes(changed))
        write_version(merged.where(F.col("itineraries") != 0), totals_dir, batch_id)

    writer = legs_stream.writeStream.foreachBatch(apply_legs).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_segments(spark: SparkSession, out_dir: str, low: float = FARE_BAND_LOW,
                     high: float = FARE_BAND_HIGH) -> DataFrame:
    """Segments of the newest group totals, with the batch job's columns and band."""
    totals = latest_totals(spark, f"{out_dir}/totals")
    if totals is None:
        return spark.createDataFrame([], SEGMENT_SCHEMA)
    avg = F.when(F.col("fares") > 0, F.col("fare_sum") / F.col("fares"))
    seg = totals.select(
        *SEGMENT_KEYS,
        F.when(F.col("passenger_rows") > 0, F.col("passengers")).alias("passengers"),
        money_round_half_up(avg).alias("avg_fare"),
    )
    return seg.where((F.col("avg_fare") > low) & (F.col("avg_fare") < high))
