"""Catalogue of the runnable jobs, by name.

Every job takes ``(spark, tables_dir)`` and returns its result as a
DataFrame; see the README for what each one computes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from loomspark.plans import (activity, backfill, codecs, enrichment, lookups, replay, revenue, tables,
                             usage)
from loomspark.streaming import jobs as stream_jobs

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "enrich_events": enrichment.enrich_events,
    "enrich_events_as_of_arrival": enrichment.enrich_events_as_of_arrival,
    "enrich_events_stream": stream_jobs.enrich_events_stream,
    "enrich_events_live": stream_jobs.enrich_events_live,
    "replay_in_arrival_order": replay.replay_in_arrival_order,
    "enrich_events_from_csv": backfill.enrich_events_from_csv,
    "unmatched_events": enrichment.unmatched_events,
    "join_event_types": enrichment.join_event_types,
    "join_accounts": enrichment.join_accounts,
    "encode_enriched_events": enrichment.encode_enriched_events,
    "count_enriched_by_account": enrichment.count_enriched_by_account,
    "activity_counts_end_to_end": stream_jobs.activity_counts_end_to_end,
    "latest_accounts": tables.latest_accounts,
    "latest_subscriptions": tables.latest_subscriptions,
    "latest_event_types": tables.latest_event_types,
    "rekey_changelog": tables.rekey_changelog,
    "latest_subscription_per_account": tables.latest_subscription_per_account,
    "maintain_accounts_stream": stream_jobs.maintain_accounts_stream,
    "maintain_subscriptions_stream": stream_jobs.maintain_subscriptions_stream,
    "maintain_subscription_per_account_stream": stream_jobs.maintain_subscription_per_account_stream,
    "rekey_subscriptions_stream": stream_jobs.rekey_subscriptions_stream,
    "read_keyed_stream": stream_jobs.read_keyed_stream,
    "ingest_accounts": stream_jobs.ingest_accounts,
    "ingest_subscriptions": stream_jobs.ingest_subscriptions,
    "lake_report": stream_jobs.lake_report,
    "erase_accounts": stream_jobs.erase_accounts,
    "join_accounts_subscriptions": stream_jobs.join_accounts_subscriptions,
    "read_topic_rate_limited": stream_jobs.read_topic_rate_limited,
    "backfill_topics": backfill.backfill_topics,
    "load_accounts_csv": backfill.load_accounts_csv,
    "load_subscriptions_csv": backfill.load_subscriptions_csv,
    "load_event_types_csv": backfill.load_event_types_csv,
    "load_events_csv": backfill.load_events_csv,
    "serve_lookups": lookups.serve_lookups,
    "lookup_account": lookups.lookup_account,
    "lookup_subscription": lookups.lookup_subscription,
    "scan_accounts": tables.scan_accounts,
    "scan_subscriptions": tables.scan_subscriptions,
    "lookup_missing_keys": lookups.lookup_missing_keys,
    "decode_accounts_strict": codecs.decode_accounts_strict,
    "decode_subscriptions_strict": codecs.decode_subscriptions_strict,
    "decode_event_types_strict": codecs.decode_event_types_strict,
    "decode_events_strict": codecs.decode_events_strict,
    "decode_enriched_lenient": codecs.decode_enriched_lenient,
    "encode_accounts": codecs.encode_accounts,
    "encode_subscriptions": codecs.encode_subscriptions,
    "analyze_activity": activity.analyze_activity,
    "analyze_activity_stream": stream_jobs.analyze_activity_stream,
    "running_count_changelog": activity.running_count_changelog,
    "sessionize_activity": usage.sessionize_activity,
    "activity_by_segment": usage.activity_by_segment,
    "linked_accounts": usage.linked_accounts,
    "hourly_activity_stream": stream_jobs.hourly_activity_stream,
    "activity_retention": usage.activity_retention,
    "paying_account_activity": usage.paying_account_activity,
    "monthly_revenue_movement": revenue.monthly_revenue_movement,
    "subscription_history": revenue.subscription_history,
}
