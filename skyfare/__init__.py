"""skyfare: airline fare analytics on Spark.

The package turns a survey of airline tickets (itineraries) and their flight
legs (coupons) into fare segments, tunes a random-forest fare model with Spark
MLlib, and answers whole tables of route requests with passenger-weighted
prices.  Every stage is a Spark DataFrame plan; nothing is collected to the
driver except fitted statistics, category lists and trees.

Subpackages
-----------
functions   column expressions: number parsing, route keys, request parsing
sources     table readers, zip archive scans, CSV binding, stage tables
operators   relational operators: filters, joins, dedup, aggregates, audits
model       holdout split, folds, feature estimators, forest tuning and scoring
plans       composed jobs that read a folder of tables and write results
streaming   Structured Streaming versions of ingest, segments and quotes
"""

__version__ = "0.1.0"
