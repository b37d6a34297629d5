"""Declared schemas of the typed tables.

Raw survey data arrives as text.  Every table past the boundary has one of the
fixed schemas below, with snake_case names, so later stages never infer types.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Typed flight legs (one row per coupon).
LEG_COLUMNS = [
    ("itin_id", T.LongType()),
    ("seq_num", T.IntegerType()),
    ("coupons", T.IntegerType()),
    ("year", T.IntegerType()),
    ("quarter", T.IntegerType()),
    ("origin", T.StringType()),
    ("dest", T.StringType()),
    ("tk_carrier", T.StringType()),
    ("op_carrier", T.StringType()),
    ("rp_carrier", T.StringType()),
    ("passengers", T.IntegerType()),
    ("fare_class", T.StringType()),
    ("distance", T.DoubleType()),
    ("distance_group", T.IntegerType()),
    ("coupon_geo_type", T.IntegerType()),
]
LEG_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in LEG_COLUMNS])

# Typed tickets (one row per itinerary).
TICKET_COLUMNS = [
    ("itin_id", T.LongType()),
    ("coupons", T.IntegerType()),
    ("year", T.IntegerType()),
    ("quarter", T.IntegerType()),
    ("origin", T.StringType()),
    ("rp_carrier", T.StringType()),
    ("fare_per_mile", T.DoubleType()),
    ("passengers", T.IntegerType()),
    ("distance", T.DoubleType()),
]
TICKET_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in TICKET_COLUMNS])

# The seven keys of a fare segment, in their output order.
SEGMENT_KEYS = [
    "itinerary",
    "quarter",
    "rp_carrier",
    "fare_class",
    "distance",
    "distance_group",
    "coupon_geo_type",
]

SEGMENT_SCHEMA = T.StructType(
    [
        T.StructField("itinerary", T.StringType(), True),
        T.StructField("quarter", T.IntegerType(), True),
        T.StructField("rp_carrier", T.StringType(), True),
        T.StructField("fare_class", T.StringType(), True),
        T.StructField("distance", T.DoubleType(), True),
        T.StructField("distance_group", T.IntegerType(), True),
        T.StructField("coupon_geo_type", T.IntegerType(), True),
        T.StructField("passengers", T.LongType(), True),
        T.StructField("avg_fare", T.DoubleType(), True),
    ]
)

PREDICTION_SCHEMA = T.StructType(
    [
        T.StructField("itinerary", T.StringType(), True),
        T.StructField("quarter", T.IntegerType(), True),
        T.StructField("rp_carrier", T.StringType(), True),
        T.StructField("fare_class", T.StringType(), True),
        T.StructField("passengers", T.LongType(), True),
        T.StructField("price", T.DoubleType(), True),
    ]
)

QUOTE_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("itinerary", T.StringType(), True),
        T.StructField("avg_price", T.DoubleType(), True),
        T.StructField("status", T.StringType(), True),
    ]
)

# Survey CSV header names of the typed leg and ticket columns.
COUPON_HEADER_NAMES = {
    "itin_id": "ItinID",
    "seq_num": "SeqNum",
    "coupons": "Coupons",
    "year": "Year",
    "quarter": "Quarter",
    "origin": "Origin",
    "dest": "Dest",
    "tk_carrier": "TkCarrier",
    "op_carrier": "OpCarrier",
    "rp_carrier": "RPCarrier",
    "passengers": "Passengers",
    "fare_class": "FareClass",
    "distance": "Distance",
    "distance_group": "DistanceGroup",
    "coupon_geo_type": "CouponGeoType",
}
TICKET_HEADER_NAMES = {
    "itin_id": "ItinID",
    "coupons": "Coupons",
    "year": "Year",
    "quarter": "Quarter",
    "origin": "Origin",
    "rp_carrier": "RPCarrier",
    "fare_per_mile": "FarePerMile",
    "passengers": "Passengers",
    "distance": "Distance",
}

# File-name prefixes of the survey's ticket and coupon CSV members.
TICKET_MEMBER_PREFIX = "Origin_and_Destination_Survey_DB1BTicket"
COUPON_MEMBER_PREFIX = "Origin_and_Destination_Survey_DB1BCoupon"

# Numeric model features and categorical model features, in vector order.
NUMERIC_FEATURES = ["quarter", "distance", "distance_group", "coupon_geo_type", "passengers"]
CATEGORICAL_FEATURES = ["itinerary", "rp_carrier", "fare_class"]
LABEL = "avg_fare"
