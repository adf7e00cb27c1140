"""Jobs: each takes a session and the folder holding the application's tables
(``account_topic``, ``subscription_topic``, ``event_type_topic``,
``event_topic``, ``enriched_topic``, ``csv_lines``, ``lookup_requests`` as
Parquet) and returns the job's result as a DataFrame.  Jobs that must persist
intermediate topics or lake tables write them under a fresh folder of the
session's checkpoint root."""
