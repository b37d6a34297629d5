"""Zip downloads: scans, binding, quarantine and landing, against brute force.

The brute force reads the same archives with Python's zipfile and csv
modules, one line at a time, as the rules state them.
"""

from __future__ import annotations

import csv
import io
import re
import zipfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from skyfare.plans import archives as PZ
from skyfare.sources import archives as Z
from skyfare.sources.tables import read_table

TICKET_HEADER = ("ItinID,Coupons,Year,Quarter,Origin,OriginAirportID,RPCarrier,FarePerMile,Passengers,"
                 "ItinFare,Distance,")
COUPON_HEADER = ("ItinID,MktID,SeqNum,Coupons,Year,Quarter,Origin,Dest,TkCarrier,OpCarrier,RPCarrier,"
                 "Passengers,FareClass,Distance,DistanceGroup,CouponGeoType,")


def _zip(members: dict[str, str]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, text in members.items():
            zf.writestr(name, text)
    return buf.getvalue()


def _made_up_archives(spark):
    """Made-up downloads covering the member and line rules."""
    tickets = "\r\n".join([
        TICKET_HEADER,
        "100,2,2020,3,AAA,1,Q1,0.1000,1.00,99.00,1000.00,",
        "101,2,2020,3,AAA,1,Q1,0.2000, 2 ,99.00,1000,",
        "102,2,2020,3,AAA,1",                      # cut short
        TICKET_HEADER,                              # repeated header
        "",
        "103,2,2020,3,AAA,1,Q1,abc,x,99.00,500.00,",  # bad numbers stay
    ]) + "\r\n"
    coupons_a = "\n".join([
        COUPON_HEADER,
        '100,1001,1,2,2020,3,"AAA","BBB","Q1","Q1","Q1","1.00","X","1000.00",2,2,',
        '100,1002,2,2,2020,3,"BBB","AAA","Q1","Q1","Q1","1.00","X","1000.00",2,2,',
        '101,1011,1,2,2020,2,"AAA","CCC","Q1","Q1","Q1","2.50","Y","1000.00",2,2,',
        '101,1012,2,2,2020,3,"CCC","AAA","Q1","Q1","Q1","2.00","Y","1000.00",2,2,,',  # extra field
        '104,1041,1,2,2020,1,"A,B","CCC","Q1","Q1","Q1","1.00","Y","700.00",2,2,',   # quoted comma
    ])
    # Same columns in another order: binding goes by header name.
    reordered = "\n".join([
        "SeqNum,ItinID,MktID,Coupons,Year,Quarter,Dest,Origin,TkCarrier,OpCarrier,RPCarrier,"
        "Passengers,FareClass,Distance,DistanceGroup,CouponGeoType,",
        '1,105,1051,2,2020,3,"DDD","AAA","Q2","Q2","Q2","3.00","X","400.00",1,2,',
    ]) + "\n"
    files = [
        ("file:/landing/Origin_and_Destination_Survey_DB1BTicket_2020_3.zip",
         _zip({"Origin_and_Destination_Survey_DB1BTicket_2020_3.csv": tickets, "readme.html": "<p>x</p>"})),
        ("file:/landing/Origin_and_Destination_Survey_DB1BCoupon_2020_3.zip",
         _zip({"Origin_and_Destination_Survey_DB1BCoupon_2020_3_a.csv": coupons_a,
               "Origin_and_Destination_Survey_DB1BCoupon_2020_3_b.csv": reordered})),
        ("file:/landing/documentation_only.zip", _zip({"readme.html": "<p>nothing</p>"})),
        ("file:/landing/download_log.txt", b"fetched 3 files\n"),
    ]
    rows = [(p, datetime(2021, 1, 1 + i), len(c), c) for i, (p, c) in enumerate(files)]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, length long, content binary")


def brute_lines(files) -> list[tuple]:
    out = []
    for r in files.collect():
        if not r.path.endswith(".zip"):
            continue
        with zipfile.ZipFile(io.BytesIO(bytes(r.content))) as zf:
            for name in zf.namelist():
                if not name.endswith(".csv"):
                    continue
                text = zf.read(name).decode("utf-8")
                lines = text.split("\n")
                if lines and lines[-1] == "":
                    lines = lines[:-1]
                for i, line in enumerate(lines, start=1):
                    out.append((r.path, name, i, line[:-1] if line.endswith("\r") else line))
    return sorted(out)


def brute_records(files, prefix: str) -> tuple[list[dict], list[tuple]]:
    good, bad = [], []
    by_member: dict[tuple, list] = {}
    for path, member, n, line in brute_lines(files):
        by_member.setdefault((path, member), []).append((n, line))
    for (path, member), lines in by_member.items():
        if not member.startswith(prefix):
            continue
        header_line = lines[0][1]
        header = next(csv.reader([header_line]))
        for n, line in lines[1:]:
            if line == "":
                continue
            fields = next(csv.reader([line])) if line else [""]
            if line == header_line:
                bad.append((path, member, n, line, "header"))
            elif len(fields) != len(header):
                bad.append((path, member, n, line, "field_count"))
            else:
                good.append(dict(zip(header, [f if f != "" else None for f in fields]), path=path))
    return good, sorted(bad)


def _num(text, cast):
    if text is None:
        return None
    try:
        return cast(text.strip())
    except ValueError:
        return None


def test_line_scan_matches_brute_force(spark, tiny):
    for files in (_made_up_archives(spark), read_table(spark, tiny, "survey_archives")):
        got = sorted(tuple(r) for r in Z.zip_csv_lines(files).drop("header_line").collect())
        assert got == brute_lines(files)


def test_member_inventory(spark):
    files = _made_up_archives(spark)
    got = {(r.path.rsplit("/", 1)[1], r.member): (r.is_zip, r.kind, r.data_lines)
           for r in Z.archive_member_inventory(files).collect()}
    assert got[("documentation_only.zip", "readme.html")] == (True, "other", None)
    assert got[("download_log.txt", None)] == (False, None, None)
    assert got[("Origin_and_Destination_Survey_DB1BTicket_2020_3.zip",
                "Origin_and_Destination_Survey_DB1BTicket_2020_3.csv")] == (True, "ticket", 5)
    assert len(got) == 6


def test_quarantine_matches_brute_force(spark):
    files = _made_up_archives(spark)
    records = Z.csv_records(Z.zip_csv_lines(files))
    got = sorted(tuple(r) for r in Z.quarantine(records).collect())
    _, bad_t = brute_records(files, "Origin_and_Destination_Survey_DB1BTicket")
    _, bad_c = brute_records(files, "Origin_and_Destination_Survey_DB1BCoupon")
    assert got == sorted(bad_t + bad_c)
    assert {r[4] for r in got} == {"header", "field_count"}


def test_coupon_rows_bind_by_header(spark):
    files = _made_up_archives(spark)
    rows = Z.coupon_rows(Z.csv_records(Z.zip_csv_lines(files, ("coupon",)))).collect()
    good, _ = brute_records(files, "Origin_and_Destination_Survey_DB1BCoupon")
    assert len(rows) == len(good) == 5
    by_itin = {(r.itin_id, r.seq_num): r for r in rows}
    assert by_itin[(105, 1)].origin == "AAA" and by_itin[(105, 1)].dest == "DDD"
    assert by_itin[(104, 1)].origin == "A,B"
    assert by_itin[(101, 1)].passengers == 2


def test_ticket_rows_keep_bad_numbers_as_null(spark):
    files = _made_up_archives(spark)
    rows = {r.itin_id: r for r in Z.ticket_rows(Z.csv_records(Z.zip_csv_lines(files, ("ticket",)))).collect()}
    assert set(rows) == {100, 101, 103}
    assert rows[101].passengers == 2 and rows[101].distance == 1000.0
    assert rows[103].fare_per_mile is None and rows[103].passengers is None


def test_scans_match_brute_force_on_survey_archives(spark, tiny):
    files = read_table(spark, tiny, "survey_archives")
    good, _ = brute_records(files, "Origin_and_Destination_Survey_DB1BCoupon")
    got = PZ.coupon_csv_scan_job(spark, tiny)
    assert got.count() == len(good)
    want = sorted((_num(g["ItinID"], int), _num(g["SeqNum"], int), g["Origin"], g["Dest"],
                   _num(g["Distance"], float)) for g in good)
    have = sorted((r.itin_id, r.seq_num, r.origin, r.dest, r.distance) for r in got.collect())
    assert [repr(x) for x in have] == [repr(x) for x in want]
    good_t, _ = brute_records(files, "Origin_and_Destination_Survey_DB1BTicket")
    assert PZ.ticket_csv_scan_job(spark, tiny).count() == len(good_t)


def test_late_filings(spark):
    files = _made_up_archives(spark)
    coupons = Z.coupon_rows(Z.csv_records(Z.zip_csv_lines(files, ("coupon",))))
    got = {(r.year, r.quarter): (r.late_rows, r.itineraries) for r in Z.late_filings(coupons).collect()}
    assert got == {(2020, 2): (1, 1), (2020, 1): (1, 1)}


def test_incremental_refresh_lands_each_archive_once(spark, tiny, scratch):
    first = sorted(PZ.incremental_segment_refresh_job(spark, tiny, out_root=scratch).collect(), key=repr)
    landed = spark.read.parquet(next(iter(_landed(scratch)), "")).count()
    second = sorted(PZ.incremental_segment_refresh_job(spark, tiny, out_root=scratch).collect(), key=repr)
    assert first == second
    assert spark.read.parquet(next(iter(_landed(scratch)))).count() == landed
    archive_legs = PZ.coupon_csv_scan_job(spark, tiny).count()
    assert landed == archive_legs


def _landed(root: str) -> list[str]:
    import os

    return [d for d, _, _ in os.walk(root) if d.endswith(os.path.join("landed", "legs"))]


def test_archive_period_from_file_name(spark):
    df = spark.createDataFrame([("x/Origin_and_Destination_Survey_DB1BCoupon_2020_4.zip",), ("x/log.txt",)], "path string")
    y, q = Z.archive_period(F.col("path"))
    assert [tuple(r) for r in df.select(y, q).collect()] == [(2020, 4), (None, None)]


@pytest.mark.parametrize("pattern", [Z.CSV_FIELD])
def test_field_pattern_counts_trailing_empty_field(spark, pattern):
    assert re.compile(pattern) is not None
    df = spark.createDataFrame([("a,b,",), ('"x,y",,z',), ("",)], "line string")
    got = [list(r[0]) for r in df.select(Z.split_csv_fields(F.col("line"))).collect()]
    assert got == [["a", "b", ""], ["x,y", "", "z"], [""]]


def test_fields_bind_to_the_first_header_of_their_name(spark):
    # Made-up records: an absent, a repeated and an empty column, and a header without names.
    records = spark.createDataFrame(
        [("a", ["X", "Y", "X"], ["1", "", "3"]), ("b", ["Y"], ["2"]), ("c", [""], [""])],
        "path string, header_fields array<string>, fields array<string>")
    got = sorted(tuple(r) for r in Z._bind(records, {"x": "X", "y": "Y"}).collect())
    assert got == [("a", "1", None), ("b", None, "2"), ("c", None, None)]


@pytest.mark.parametrize("rows", [Z.coupon_rows, Z.ticket_rows])
def test_code_made_for_typed_lines_is_short_enough_to_be_compiled(spark, scratch, rows, capsys):
    Z.zip_csv_lines(_made_up_archives(spark)).write.parquet(f"{scratch}/lines")
    rows(Z.csv_records(spark.read.parquet(f"{scratch}/lines"))).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000
