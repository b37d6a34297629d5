"""Stream jobs: final results equal the batch jobs, across stops and restarts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from skyfare.operators import quotes as Q
from skyfare.plans.archives import coupon_csv_scan_job
from skyfare.plans.segments import segments_frame
from skyfare.sources.tables import read_table, read_tickets
from skyfare.streaming import archive_ingest as AI
from skyfare.streaming import requests as RQ
from skyfare.streaming import segments as SS
from skyfare.streaming.versions import newest_version, write_version


def _land(df, folder, files, seed):
    df.withColumn("_r", F.rand(seed)).repartitionByRange(files, "_r").drop("_r").write.mode("append").parquet(folder)


def _sorted(df):
    return sorted(df.collect(), key=repr)


def test_segment_stream_equals_batch_across_restart(spark, odd, scratch):
    legs = read_table(spark, odd, "coupon_legs")
    first, rest = legs.randomSplit([0.5, 0.5], seed=3)
    landing, out, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    _land(first, landing, 3, 1)
    stream = spark.readStream.schema(legs.schema).option("maxFilesPerTrigger", 1).parquet(landing)
    SS.start_segment_stream(stream, read_tickets(spark, odd), out, ckpt).awaitTermination()
    # Re-deliver some rows and add the rest, then restart from the checkpoint.
    _land(rest.unionByName(first.limit(200)), landing, 4, 2)
    stream = spark.readStream.schema(legs.schema).option("maxFilesPerTrigger", 2).parquet(landing)
    SS.start_segment_stream(stream, read_tickets(spark, odd), out, ckpt).awaitTermination()
    got = SS.current_segments(spark, out)
    want = segments_frame(spark, odd)
    assert _sorted(got.select(*want.columns)) == _sorted(want)


def test_quote_stream_answers_each_request_once(spark, odd, scratch):
    requests = read_table(spark, odd, "fare_requests")
    landing, out, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    _land(requests, landing, 3, 5)
    prices = segments_frame(spark, odd).withColumn("price", F.col("avg_fare"))
    schema = requests.schema
    RQ.start_quote_stream(spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing),
                          prices, out, ckpt).awaitTermination()
    _land(requests.limit(50), landing, 1, 6)   # re-delivered copies after a restart
    RQ.start_quote_stream(spark.readStream.schema(schema).parquet(landing), prices, out, ckpt).awaitTermination()
    got = spark.read.parquet(out)
    assert got.count() == got.select("request_id").distinct().count()
    assert _sorted(got) == _sorted(Q.route_quotes(prices, requests))


def test_route_hour_counts_include_late_rows(spark, odd, scratch):
    requests = read_table(spark, odd, "fare_requests")
    landing, out, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    _land(requests, landing, 4, 8)
    stream = spark.readStream.schema(requests.schema).option("maxFilesPerTrigger", 1).parquet(landing)
    RQ.start_route_hour_counts(stream, out, ckpt).awaitTermination()
    got = RQ.latest_counts(spark, out)
    ok = Q.normalized_requests(requests).where("status = 'ok'").join(
        requests.dropDuplicates(["request_id"]).select("request_id", "requested_at"), "request_id")
    want = ok.groupBy("itinerary", F.date_trunc("hour", "requested_at").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("requests"))
    assert _sorted(got.select(*want.columns)) == _sorted(want)


def test_route_hour_counts_keep_only_seen_requests_as_state(spark, scratch):
    # Made-up requests: copies within and between batches, a late one, and texts that name no route.
    batches = [
        [(1, "aaa bbb", 10), (1, "aaa bbb", 10), (2, "AAA BBB", 3700), (3, None, 20)],
        [(4, "aaa bbb", 30), (2, "AAA BBB", 3700), (5, "aaa", 40), (6, "ccc ddd", 7300)],
        [(1, "aaa bbb", 10), (3, None, 20)],
    ]
    landing, out, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    for rows in batches:
        frame = spark.createDataFrame(rows, "request_id long, request string, at long")
        frame.select("request_id", "request", F.timestamp_seconds("at").alias("requested_at")).write.mode("append").parquet(landing)
        stream = spark.readStream.schema("request_id long, request string, requested_at timestamp").parquet(landing)
        query = RQ.start_route_hour_counts(stream, out, ckpt)
        query.awaitTermination()
    assert len(query.lastProgress["stateOperators"]) == 1
    got = {(r.itinerary, r.hour): r.requests
           for r in RQ.latest_counts(spark, out).withColumn("hour", F.unix_timestamp("hour_start") / 3600).collect()}
    assert got == {("AAA_BBB", 0): 2, ("AAA_BBB", 1): 1, ("CCC_DDD", 2): 1}


def test_archive_ingest_processes_each_file_once(spark, tiny, scratch):
    import pandas as pd

    listing = read_table(spark, tiny, "survey_archives").toPandas().sort_values("modification_time")
    landing, out, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    os.makedirs(landing)
    half = len(listing) // 2

    def land(part, tag):
        for i, rec in enumerate(part.to_dict("records")):
            pd.DataFrame([rec]).to_parquet(f"{landing}/{tag}-{i}.parquet", index=False, coerce_timestamps="us",
                                           allow_truncated_timestamps=True)

    land(listing.iloc[:half], "a")
    AI.start_archive_ingest(AI.listing_stream(spark, landing), out, ckpt).awaitTermination()
    land(listing.iloc[half:], "b")
    AI.start_archive_ingest(AI.listing_stream(spark, landing), out, ckpt).awaitTermination()
    AI.start_archive_ingest(AI.listing_stream(spark, landing), out, ckpt).awaitTermination()
    got = AI.ingested_coupons(spark, out)
    want = coupon_csv_scan_job(spark, tiny)
    assert _sorted(got.drop("path")) == _sorted(want)
    from skyfare.plans.archives import archive_listing, archive_records
    from skyfare.sources.archives import quarantine

    expected = quarantine(archive_records(archive_listing(spark, tiny), ("coupon",)))
    assert _sorted(AI.quarantined_lines(spark, out)) == _sorted(expected)


@pytest.mark.parametrize("fmt", ["binaryFile"])
def test_binary_file_stream_reads_a_download_folder(spark, scratch, fmt):
    import io
    import zipfile

    folder = f"{scratch}/downloads"
    os.makedirs(folder)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        # Made-up coupon rows for the test.
        zf.writestr("Origin_and_Destination_Survey_DB1BCoupon_2020_3.csv",
                    "ItinID,SeqNum,Coupons,Year,Quarter,Origin,Dest,TkCarrier,OpCarrier,RPCarrier,Passengers,"
                    "FareClass,Distance,DistanceGroup,CouponGeoType,\n1,1,2,2020,3,AAA,BBB,Q1,Q1,Q1,1.00,X,500.00,1,2,\n")
    with open(f"{folder}/Origin_and_Destination_Survey_DB1BCoupon_2020_3.zip", "wb") as fh:
        fh.write(buf.getvalue())
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    AI.start_archive_ingest(AI.archive_file_stream(spark, folder), out, ckpt).awaitTermination()
    rows = AI.ingested_coupons(spark, out).collect()
    assert len(rows) == 1 and rows[0].origin == "AAA" and rows[0].passengers == 1


def test_archives_that_wait_are_unzipped_together(spark, tiny, scratch):
    listing = read_table(spark, tiny, "survey_archives").select("path", "modification_time", "length", "content")
    listing.repartitionByRange(6, "path").write.parquet(f"{scratch}/in")
    AI.start_archive_ingest(AI.listing_stream(spark, f"{scratch}/in"), f"{scratch}/out", f"{scratch}/ckpt").awaitTermination()
    batches = spark.read.parquet(f"{scratch}/out/coupons").groupBy("batch_id").agg(F.countDistinct("path").alias("archives")).collect()
    assert len(batches) == 1 and batches[0].archives > 1


def test_only_better_legs_displace_kept_ones(spark):
    rows = lambda legs: spark.createDataFrame(
        [(i, (seq is None, seq, False, fare)) for i, seq, fare in legs],
        "itin_id long, leg struct<seq_missing: boolean, seq_num: int, fare_missing: boolean, fare: double>")
    kept = rows([(1, 2, 90.0), (1, 3, 10.0), (2, 1, 90.0), (3, None, 90.0), (5, 1, 1.0)])
    found = rows([(1, 1, 99.0), (2, 1, 90.0), (3, 4, 95.0), (4, 7, 80.0)])
    got = {r.itin_id: (r.old and r.old.seq_num, r.old and r.old.fare, r.leg.seq_num) for r in SS.better_legs(found, kept).collect()}
    assert got == {1: (2, 90.0, 1), 3: (None, 90.0, 4), 4: (None, None, 7)}


def test_changed_legs_and_totals_are_added_up_in_one_shuffle(spark):
    leg = "struct<itinerary: string, quarter: int, rp_carrier: string, fare_class: string, distance: double, " \
          "distance_group: int, coupon_geo_type: int, passengers: int, fare: double>"
    first, second = ("A_B", 1, "Q1", None, 500.0, 1, 2), (None, 1, "Q1", "X", None, 1, 2)
    changes = lambda rows: SS._changes(spark.createDataFrame(rows, f"old {leg}, leg {leg}"))
    before = SS.merged_totals(None, changes([(None, (*first, 3, 90.25)), (None, (*first, None, None)), (None, (*second, 1, 10.0))]))
    after = SS.merged_totals(before.localCheckpoint(), changes([((*first, 3, 90.25), (*second, 5, 20.5))]))
    got = {r.itinerary: (r.passengers, r.passenger_rows, float(r.fare_sum), r.fares, r.itineraries) for r in after.collect()}
    assert got == {"A_B": (0, 0, 0.0, 0, 1), None: (6, 2, 30.5, 2, 2)}
    assert after._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1].count("Exchange ") == 1


def test_finding_the_newest_version_reads_no_rows(spark, scratch):
    path = f"{scratch}/table"
    assert newest_version(spark, path) is None
    for batch in (0, 2, 10):
        write_version(spark.range(batch, batch + 3), path, batch)
    ids = lambda before=None: sorted(r.id for r in newest_version(spark, path, before).collect())
    assert (ids(), ids(10), ids(2)) == ([10, 11, 12], [2, 3, 4], [0, 1, 2])
    assert newest_version(spark, path, 0) is None
    spark.sparkContext.setJobGroup("newest", "finding the newest version")
    newest_version(spark, path)
    spark.sparkContext.setJobGroup("schema", "reading the schema")
    spark.read.parquet(path)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup
    assert len(jobs("newest")) == len(jobs("schema"))
