"""Sources and sinks: keyed topics (batch and stream), CSV backfill feeds and
the date-partitioned lake."""
