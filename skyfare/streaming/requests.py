"""Fare requests as a stream: quotes for each request and counts per route-hour.

A request may be delivered more than once and may arrive after later
requests.  Each ``request_id`` is answered once: the stream drops repeats
with a state-store deduplication on ``request_id`` and no watermark, so no
request is ever discarded for being late.  The state holds one key per
request seen, which a RocksDB state store keeps on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyfare.functions.numbers import money_round_half_even
from skyfare.operators.quotes import weighted_price_aggs, with_route_status
from skyfare.streaming.versions import newest_version, write_version


def distinct_requests(requests_stream: DataFrame) -> DataFrame:
    """Requests with re-delivered copies removed, normalized to route keys."""
    return with_route_status(requests_stream.dropDuplicates(["request_id"]), keep=("requested_at",))


def route_prices(prices: DataFrame, price: str = "price") -> DataFrame:
    """Per-route weighted price of a static table of priced segments."""
    return prices.groupBy("itinerary").agg(*weighted_price_aggs(price, "passengers")).select(
        "itinerary", F.lit(True).alias("_known"), F.col("weighted_fare").alias("_price")
    )


def quote_stream(requests_stream: DataFrame, routes: DataFrame) -> DataFrame:
    """Quotes for streamed requests against a static per-route price table.

    ``routes`` comes from :func:`route_prices`; the join is stream-static.
    """
    joined = distinct_requests(requests_stream).join(routes, "itinerary", "left")
    status = (
        F.when(F.col("status") == "invalid", F.lit("invalid"))
        .when(F.col("_known").isNull(), F.lit("not_found"))
        .when(F.col("_price").isNull(), F.lit("no_price"))
        .otherwise(F.lit("ok"))
    )
    return joined.select(
        "request_id",
        "itinerary",
        F.when(status == "ok", money_round_half_even(F.col("_price"))).alias("avg_price"),
        status.alias("status"),
    )


def start_quote_stream(requests_stream: DataFrame, prices: DataFrame, out_dir: str, checkpoint: str,
                       price: str = "price", available_now: bool = True) -> StreamingQuery:
    """Append quotes to a Parquet table; the file sink's log makes it exactly-once.

    Route prices are aggregated once and stored beside the checkpoint, so each
    micro-batch joins the small per-route table.
    """
    spark = requests_stream.sparkSession
    routes_path = f"{checkpoint}_route_prices"
    route_prices(prices, price).write.mode("overwrite").parquet(routes_path)
    writer = (
        quote_stream(requests_stream, spark.read.parquet(routes_path))
        .writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def route_hour_counts(requests: DataFrame, previous: DataFrame | None = None) -> DataFrame:
    """Valid requests per route and UTC hour of request time, added to ``previous`` counts.

    ``requests`` are rows of :func:`distinct_requests`.
    """
    # Seconds since 1970 have UTC hours whatever the session's time zone.
    hour = F.timestamp_seconds(F.floor(F.unix_timestamp("requested_at") / 3600) * 3600)
    rows = requests.where(F.col("status") == "ok").select(
        "itinerary", hour.alias("hour_start"), F.lit(1).cast("long").alias("requests")
    )
    if previous is not None:
        rows = previous.unionByName(rows)
    return rows.groupBy("itinerary", "hour_start").agg(F.sum("requests").alias("requests"))


def start_route_hour_counts(requests_stream: DataFrame, out_dir: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    """Keep per route-hour counts in ``out_dir``, late requests included.

    The stream's state holds only the requests seen.  ``foreachBatch`` adds the
    counts of each micro-batch to a versioned table; each batch writes its own
    version from the previous one, so a replayed batch rewrites the same version.
    """
    spark = requests_stream.sparkSession

    def add(new: DataFrame, batch_id: int) -> None:
        write_version(route_hour_counts(new, latest_counts(spark, out_dir, before=batch_id)), out_dir, batch_id)

    writer = distinct_requests(requests_stream).writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def latest_counts(spark: SparkSession, out_dir: str, before: int | None = None) -> DataFrame | None:
    """Newest version of the route-hour counts (older than ``before`` if given)."""
    return newest_version(spark, out_dir, before)
