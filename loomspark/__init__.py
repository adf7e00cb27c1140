"""loomspark: user-activity analytics on Spark.

Loads account, subscription, event-type and event records from keyed JSON
topics and CSV backfill files, keeps the current version of every record,
enriches each event with its type, account and subscription, counts activity
per account, answers lookups against current state and ingests record history
into a date-partitioned lake -- all as DataFrame and Structured Streaming jobs.

Packages: ``functions`` (column expressions: JSON codecs, time conversions,
request parsing), ``sources`` (topics, CSV feeds, lake), ``operators``
(latest-by-key, enrichment joins, as-of joins, skew-safe numbering, counts),
``plans`` (batch jobs over a folder of tables) and ``streaming`` (stream jobs).
"""

__version__ = "0.1.0"
