"""Hand-made survey rows with known segments and quotes.

All rows are made up for the tests.  Itineraries: 1 and 2 pool two years into
one quarter; 3 has no ticket; 4 is a second quarter of the same route; 5 has
one coupon; 6's first leg fails the carrier rule; 7 and 8 average exactly 50
and 2500; 9 averages 50.004; 10 has no fare; 11 fails the carrier rule on both
legs; 12 lists its legs out of order with a NULL fare class and carrier NA.
"""

from __future__ import annotations

from pyspark.sql import types as T

RAW_TICKET_SCHEMA = T.StructType(
    [
        T.StructField("itin_id", T.LongType()),
        T.StructField("coupons", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("quarter", T.IntegerType()),
        T.StructField("origin", T.StringType()),
        T.StructField("rp_carrier", T.StringType()),
        T.StructField("fare_per_mile", T.StringType()),
        T.StructField("passengers", T.StringType()),
        T.StructField("distance", T.StringType()),
    ]
)

TICKETS = [
    (1, 2, 2018, 1, "JFK", "AA", "0.1000", "1.00", "4950.00"),
    (2, 2, 2019, 1, "JFK", "AA", "0.2000", "3.00", "4950.00"),
    (4, 2, 2019, 2, "JFK", "AA", "0.0800", "4.00", "4950.00"),
    (5, 1, 2019, 1, "JFK", "AA", "0.3000", "9.00", "2475.00"),
    (6, 2, 2019, 1, "BOS", "UA", "0.2500", "1.00", "1600.00"),
    (7, 2, 2019, 1, "DCA", "DL", "0.1250", "1.00", "400.00"),
    (8, 2, 2019, 1, "DCA", "DL", "6.2500", "1.00", "400.00"),
    (9, 2, 2019, 1, "AUS", "WN", "0.1389", "1.00", "360.00"),
    (11, 2, 2019, 1, "SFO", "UA", "0.5000", "1.00", "600.00"),
    (12, 2, 2019, 3, "SEA", "NA", "0.2500", "1.00", "1400.00"),
]

RAW_LEG_SCHEMA = T.StructType(
    [
        T.StructField("itin_id", T.LongType()),
        T.StructField("seq_num", T.IntegerType()),
        T.StructField("coupons", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("quarter", T.IntegerType()),
        T.StructField("origin", T.StringType()),
        T.StructField("dest", T.StringType()),
        T.StructField("tk_carrier", T.StringType()),
        T.StructField("op_carrier", T.StringType()),
        T.StructField("rp_carrier", T.StringType()),
        T.StructField("passengers", T.StringType()),
        T.StructField("fare_class", T.StringType()),
        T.StructField("distance", T.StringType()),
        T.StructField("distance_group", T.IntegerType()),
        T.StructField("coupon_geo_type", T.IntegerType()),
    ]
)

LEGS = [
    (1, 1, 2, 2018, 1, "JFK", "LAX", "AA", "AA", "AA", "1.00", "X", "2475.00", 5, 2),
    (1, 2, 2, 2018, 1, "LAX", "JFK", "AA", "AA", "AA", "1.00", "X", "2475.00", 5, 2),
    (2, 1, 2, 2019, 1, "JFK", "LAX", "AA", "AA", "AA", "3.00", "X", "2475.00", 5, 2),
    (2, 2, 2, 2019, 1, "LAX", "JFK", "AA", "AA", "AA", "3.00", "X", "2475.00", 5, 2),
    (3, 1, 2, 2019, 1, "JFK", "LAX", "AA", "AA", "AA", "2.00", "X", "2475.00", 5, 2),
    (3, 2, 2, 2019, 1, "LAX", "JFK", "AA", "AA", "AA", "2.00", "X", "2475.00", 5, 2),
    (4, 1, 2, 2019, 2, "JFK", "LAX", "AA", "AA", "AA", "4.00", "X", "2475.00", 5, 2),
    (4, 2, 2, 2019, 2, "LAX", "JFK", "AA", "AA", "AA", "4.00", "X", "2475.00", 5, 2),
    (5, 1, 1, 2019, 1, "JFK", "LAX", "AA", "AA", "AA", "9.00", "X", "2475.00", 5, 2),
    (6, 1, 2, 2019, 1, "BOS", "ORD", "UA", "OO", "UA", "1.00", "X", "750.00", 2, 2),
    (6, 2, 2, 2019, 1, "ORD", "DEN", "UA", "UA", "UA", "1.00", "X", "850.00", 2, 2),
    (7, 1, 2, 2019, 1, "DCA", "LGA", "DL", "DL", "DL", "1.00", "X", "200.00", 1, 2),
    (7, 2, 2, 2019, 1, "LGA", "DCA", "DL", "DL", "DL", "1.00", "X", "200.00", 1, 2),
    (8, 1, 2, 2019, 1, "DCA", "LGA", "DL", "DL", "DL", "1.00", "F", "200.00", 1, 2),
    (8, 2, 2, 2019, 1, "LGA", "DCA", "DL", "DL", "DL", "1.00", "F", "200.00", 1, 2),
    (9, 1, 2, 2019, 1, "AUS", "DAL", "WN", "WN", "WN", "1.00", "X", "180.00", 1, 2),
    (9, 2, 2, 2019, 1, "DAL", "AUS", "WN", "WN", "WN", "1.00", "X", "180.00", 1, 2),
    (10, 1, 2, 2019, 4, "HNL", "OGG", "HA", "HA", "HA", "1.00", "X", "100.00", 1, 1),
    (10, 2, 2, 2019, 4, "OGG", "HNL", "HA", "HA", "HA", "1.00", "X", "100.00", 1, 1),
    (11, 1, 2, 2019, 1, "SFO", "BUR", "UA", None, "UA", "1.00", "X", "300.00", 1, 2),
    (11, 2, 2, 2019, 1, "BUR", "SFO", "UA", "UA", "OO", "1.00", "X", "300.00", 1, 2),
    (12, 2, 2, 2019, 3, "SLC", "PHX", "NA", "NA", "NA", "1.00", None, "600.00", 2, 2),
    (12, 1, 2, 2019, 3, "SEA", "SLC", "NA", "NA", "NA", "1.00", None, "800.00", 2, 2),
]

SEGMENTS = [
    ("JFK_LAX", 1, "AA", "X", 2475.0, 5, 2, 6, 742.5),
    ("JFK_LAX", 2, "AA", "X", 2475.0, 5, 2, 4, 396.0),
    ("ORD_DEN", 1, "UA", "X", 850.0, 2, 2, 1, 400.0),
    ("SEA_SLC", 3, "NA", None, 800.0, 2, 2, 1, 350.0),
]

# Free-text requests, made up for the tests, with their expected answers.
REQUESTS = [
    (1, "jfk lax", "JFK_LAX", 603.9, "ok"),
    (2, "ORD   den", "ORD_DEN", 400.0, "ok"),
    (3, "LAX JFK", "LAX_JFK", None, "not_found"),
    (4, "BOS DEN", "BOS_DEN", None, "not_found"),
    (5, "JFK", None, None, "invalid"),
    (6, "JFK LAX SFO", None, None, "invalid"),
    (7, " sea\tslc ", "SEA_SLC", 350.0, "ok"),
    (8, None, None, None, "invalid"),
    (9, "", None, None, "invalid"),
    (10, "ｊｆｋ lax", "ＪＦＫ_LAX", None, "not_found"),
    (11, "jfk\u00a0lax", "JFK_LAX", 603.9, "ok"),
    (12, "\u3000dca\u2003lga\n", "DCA_LGA", None, "no_price"),
]


def raw_tables(spark):
    return spark.createDataFrame(LEGS, RAW_LEG_SCHEMA), spark.createDataFrame(TICKETS, RAW_TICKET_SCHEMA)
