"""How far a route's price can be trusted, by resampling the surveyed tickets.

The survey holds a sample of all tickets.  Drawing as many tickets again from it,
with replacement, shows how much a price would differ with another sample.  In a
large table each ticket is then drawn a Poisson-distributed number of times,
independently of the others, so no task has to know the whole table.  The numbers
come from a generator seeded by the segment: a task that runs again draws the same.

Tickets are sorted by route and segment once.  A task then follows them and keeps
the sums of one segment and one route for all resamples, so neither what is shuffled
nor memory grows with the number of resamples.  Only a route that lies across the
border of two tasks is added up after another shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import exp, factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfare.operators.segments import FARE_BAND_HIGH, FARE_BAND_LOW
from skyfare.schemas import SEGMENT_KEYS

RESAMPLES = 1000
# More draws of one ticket than this have a chance below 1e-15.
MOST_DRAWS = 17
RANGE = (0.025, 0.975)
#: Tickets that are drawn at once.
BLOCK = 1024

PART_SCHEMA = "route long, resample int, surveyed boolean, people double, cents double, price double, low double, high double"


def times_drawn(ticket: str, resample: str) -> Column:
    """How often a resample draws a ticket, as a column: Poisson-distributed with mean 1."""
    chance = F.shiftrightunsigned(F.xxhash64(ticket, resample), 11) / F.lit(float(1 << 53))
    upto, steps = 0.0, []
    for draws in range(MOST_DRAWS):
        upto += exp(-1) / factorial(draws)
        steps.append((upto, draws))
    drawn = F.when(chance < steps[0][0], 0)
    for bound, draws in steps[1:]:
        drawn = drawn.when(chance < bound, draws)
    return drawn.otherwise(MOST_DRAWS)


def _code(*columns: str) -> Column:
    """A number that stands for these values; counting by numbers is much faster than by text."""
    return F.xxhash64(*columns, *[F.isnull(c) for c in columns])


def _segment_cents(fare_sum: np.ndarray, fares: np.ndarray) -> np.ndarray:
    """Mean fares in whole cents, rounded as those of the fare segments; 0 outside the fare band."""
    mean = np.divide(fare_sum, fares, out=np.zeros(len(fares)), where=fares > 0)
    cents = np.floor(np.rint(mean * 1e8) / 1e6 + 0.5)
    return np.where((cents > 100 * FARE_BAND_LOW) & (cents < 100 * FARE_BAND_HIGH), cents, 0)


class _Route:
    """Passengers and fares of a route in every resample; number 0 is the survey itself."""

    def __init__(self, route: int, resamples: int):
        self.route, self.surveyed, self.segment = route, False, None
        self.people, self.cents = np.zeros((2, resamples + 1))

    def add(self, segment: int, tickets: np.ndarray) -> None:
        """Draw tickets of a segment, given as rows of passengers, fare and whether there is a fare."""
        if segment != self.segment:
            self.close_segment()
            self.segment, self.random, self.sums = segment, np.random.default_rng(segment % (1 << 64)), 0
        for start in range(0, len(tickets), BLOCK):
            part = tickets[start : start + BLOCK]
            drawn = np.ones((len(part), len(self.people)))
            drawn[:, 1:] = self.random.poisson(1.0, (len(part), len(self.people) - 1))
            self.sums = self.sums + part.T @ drawn

    def close_segment(self) -> None:
        """Add the segment to the route where its mean fare is plausible."""
        if self.segment is not None:
            people, fare_sum, fares = self.sums
            cents = _segment_cents(fare_sum, fares)
            self.surveyed |= bool(cents[0])
            self.people += np.where(cents > 0, people, 0)
            self.cents += cents * people

    def result(self, whole: bool) -> dict[str, list]:
        """One row with price and range, or one row per resample if other tasks may hold more of the route."""
        self.close_segment()
        if not whole:
            n = len(self.people)
            return {"route": [self.route] * n, "resample": range(n), "surveyed": [self.surveyed] * n, "people": self.people,
                    "cents": self.cents, "price": [None] * n, "low": [None] * n, "high": [None] * n}
        priced = self.people != 0
        prices = self.cents[priced] / self.people[priced] / 100
        again = prices[int(priced[0]) :]
        low, high = np.quantile(again, RANGE) if len(again) else (None, None)
        return {"route": [self.route], "resample": [None], "surveyed": [self.surveyed], "people": [None], "cents": [None],
                "price": [prices[0] if priced[0] else None], "low": [low], "high": [high]}


def _resampled(tickets: DataFrame, resamples: int) -> DataFrame:
    """Prices or sums of the routes in each task, from tickets sorted by route and segment."""
    double = pa.float64()
    schema = pa.schema([("route", pa.int64()), ("resample", pa.int32()), ("surveyed", pa.bool_()), ("people", double),
                        ("cents", double), ("price", double), ("low", double), ("high", double)])

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, first = None, True
        for batch in batches:
            route, segment = (batch.column(c).to_numpy() for c in ("route", "segment"))
            rows = np.stack([batch.column(c).to_numpy() for c in ("passengers", "fare", "has_fare")], axis=1)
            starts = np.flatnonzero(np.append(True, (route[1:] != route[:-1]) | (segment[1:] != segment[:-1]))) if len(route) else []
            for start, end in zip(starts, [*starts[1:], len(route)]):
                if here is None or here.route != route[start]:
                    if here is not None:
                        yield pa.RecordBatch.from_pydict(here.result(not first), schema)
                        first = False
                    here = _Route(int(route[start]), resamples)
                here.add(int(segment[start]), rows[start:end])
        if here is not None:
            yield pa.RecordBatch.from_pydict(here.result(False), schema)

    return tickets.mapInArrow(follow, PART_SCHEMA)


def quote_confidence(kept_legs: DataFrame, resamples: int = RESAMPLES) -> DataFrame:
    """Per priced route: tickets, price, and the range that holds 95% of resampled prices.

    ``low`` and ``high`` leave out resamples that give the route no price, and are
    NULL if none does.  A route whose weights sum to zero has a row without a price.
    """
    number = lambda c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)
    tickets = kept_legs.select(
        "itin_id", number("passengers"), number("fare"), F.col("fare").isNotNull().cast("double").alias("has_fare"),
        _code("itinerary").alias("route"), _code(*SEGMENT_KEYS).alias("segment"),
    )
    # Every ticket is drawn a thousand times, so even a small table is worth many tasks.
    tasks = int(kept_legs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["route", "segment", "itin_id", "fare", "passengers"]
    parts = _resampled(tickets.repartitionByRange(tasks, "route", "segment").sortWithinPartitions(*order), resamples)
    known = ["price", "low", "high"]
    added = parts.groupBy("route", "resample").agg(
        F.max("surveyed").alias("surveyed"), F.sum("people").alias("people"), F.sum("cents").alias("cents"), *[F.max(c).alias(c) for c in known])
    price = F.when(F.col("people") != 0, F.col("cents") / F.col("people") / 100)
    spread = added.groupBy("route").agg(
        F.max("surveyed").alias("_surveyed"),
        F.max(F.when(F.col("resample") == 0, price).otherwise(F.col("price"))).alias("price"),
        F.percentile(F.when(F.col("resample") > 0, price), F.array(*map(F.lit, RANGE))).alias("_range"),
        *[F.max(c).alias(c) for c in known[1:]],
    ).where("_surveyed")
    sizes = kept_legs.groupBy("itinerary").agg(F.count(F.lit(1)).alias("itineraries"))
    return spread.join(sizes.withColumn("route", _code("itinerary")), "route").select(
        "itinerary", "itineraries", "price", *[F.coalesce(F.col("_range")[i], c).alias(c) for i, c in enumerate(known[1:])]
    )
