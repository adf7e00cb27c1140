"""DuckDB SQL that decodes the application's topics, used to state what the
jobs must return.  Each fragment is a list of CTEs over views named like the
tables (``account_topic`` ...); ``with_ctes`` joins the fragments a statement
needs into one WITH clause."""

from __future__ import annotations


def _ms_date(field: str) -> str:
    return f"CAST(epoch_ms(CAST(json_extract(value, '$.{field}') AS BIGINT)) AS DATE)"


def _ms_ts(field: str) -> str:
    return f"epoch_ms(CAST(json_extract(value, '$.{field}') AS BIGINT))"


def _opt_int(field: str) -> str:
    return (f"CASE WHEN json_type(value, '$.{field}') IN ('BIGINT', 'UBIGINT') "
            f"THEN CAST(json_extract(value, '$.{field}') AS INT) END")


def _int(field: str) -> str:
    return f"CAST(json_extract(value, '$.{field}') AS INT)"


def _opt_text(field: str) -> str:
    return f"CASE WHEN json_type(value, '$.{field}') = 'VARCHAR' THEN value->>'$.{field}' END"


ACCOUNTS = f"""accounts AS (
  SELECT {_int('id')} AS id, value->>'$.channel' AS channel, {_ms_date('dateOfBirth')} AS dateOfBirth,
         {_opt_text('country')} AS country, partition_id, log_offset, log_time
  FROM account_topic)"""

SUBSCRIPTIONS = f"""subscriptions AS (
  SELECT {_int('id')} AS id, {_int('accountID')} AS accountID, value->>'$.product' AS product,
         {_ms_date('startDate')} AS startDate, {_ms_date('endDate')} AS endDate,
         {_opt_int('mrr')} AS mrr, {_opt_int('quantity')} AS quantity, {_opt_int('units')} AS units,
         {_int('billPeriodMonths')} AS billPeriodMonths, partition_id, log_offset, log_time
  FROM subscription_topic)"""

EVENT_TYPES = f"""event_types AS (
  SELECT {_int('eventTypeID')} AS eventTypeID, value->>'$.eventTypeName' AS eventTypeName,
         partition_id, log_offset, log_time
  FROM event_type_topic)"""

EVENTS = f"""events_decoded AS (
  SELECT {_int('accountID')} AS accountID, {_ms_ts('eventTime')} AS eventTime,
         {_int('eventTypeID')} AS eventTypeID, partition_id, log_offset, log_time
  FROM event_topic)"""

CURRENT = """cur_accounts AS (
  SELECT id, channel, dateOfBirth, country FROM accounts
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY log_offset DESC, partition_id DESC) = 1),
cur_subscriptions AS (
  SELECT id, accountID, product, startDate, endDate, mrr, quantity, units, billPeriodMonths
  FROM subscriptions
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY log_offset DESC, partition_id DESC) = 1),
cur_types AS (
  SELECT eventTypeID, eventTypeName FROM event_types
  QUALIFY row_number() OVER (PARTITION BY eventTypeID ORDER BY log_offset DESC, partition_id DESC) = 1),
sub_per_account AS (
  SELECT accountID, id, product, startDate, endDate, mrr, quantity, units, billPeriodMonths
  FROM subscriptions
  QUALIFY row_number() OVER (PARTITION BY accountID
                             ORDER BY log_time DESC, partition_id DESC, log_offset DESC) = 1)"""

ENRICHED = """enriched AS (
  SELECT a.channel, a.dateOfBirth, a.country, e.eventTime, t.eventTypeName,
         s.id AS subscriptionID, e.accountID, s.product, s.startDate AS subscriptionStartDate,
         s.endDate AS subscriptionEndDate, s.mrr, s.quantity, s.units, s.billPeriodMonths
  FROM events_decoded e
  JOIN cur_types t ON t.eventTypeID = e.eventTypeID
  JOIN cur_accounts a ON a.id = e.accountID
  JOIN sub_per_account s ON s.accountID = e.accountID)"""

def _int32(field: str) -> str:
    return (f"json_type(value, '$.{field}') IN ('BIGINT', 'UBIGINT') "
            f"AND TRY_CAST(json_extract(value, '$.{field}') AS INT) IS NOT NULL")


def _int64(field: str) -> str:
    return (f"json_type(value, '$.{field}') IN ('BIGINT', 'UBIGINT') "
            f"AND TRY_CAST(json_extract(value, '$.{field}') AS BIGINT) IS NOT NULL")


def _opt_int32(field: str) -> str:
    return f"(coalesce(json_type(value, '$.{field}'), 'NULL') = 'NULL' OR ({_int32(field)}))"


def _opt_text_ok(field: str) -> str:
    return (f"(coalesce(json_type(value, '$.{field}'), 'NULL') IN ('VARCHAR', 'NULL') "
            f"OR (json_type(value, '$.{field}') = 'OBJECT' "
            f"AND json_extract(value, '$.{field}') = json('{{\"waived\":true}}')))")


ENRICHED_EVENTS = f"""enriched_decoded AS (
  SELECT key, partition_id, log_offset, value FROM enriched_topic
  WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
    AND json_type(value, '$.channel') = 'VARCHAR' AND json_type(value, '$.eventTypeName') = 'VARCHAR'
    AND json_type(value, '$.product') = 'VARCHAR'
    AND {_int64('dateOfBirth')} AND {_int64('eventTime')}
    AND {_int64('subscriptionStartDate')} AND {_int64('subscriptionEndDate')}
    AND {_int32('subscriptionID')} AND {_int32('accountID')} AND {_int32('billPeriodMonths')}
    AND {_opt_text_ok('country')}
    AND {_opt_int32('mrr')} AND {_opt_int32('quantity')} AND {_opt_int32('units')})"""


def _json_ms_date(c: str) -> str:
    return f"epoch_ms(CAST({c} AS TIMESTAMP))"


def _json_text(c: str) -> str:
    return f"CASE WHEN {c} IS NULL THEN json('{{\"waived\":true}}') ELSE to_json({c}) END"


# Canonical compact JSON of a record, in DuckDB, from the decoded columns.
ACCOUNT_JSON = (f"json_object('id', id, 'channel', channel, 'dateOfBirth', "
                f"{_json_ms_date('dateOfBirth')}, 'country', {_json_text('country')})")
SUBSCRIPTION_JSON = (f"json_object('id', id, 'accountID', accountID, 'product', product, "
                     f"'startDate', {_json_ms_date('startDate')}, 'endDate', "
                     f"{_json_ms_date('endDate')}, 'mrr', mrr, 'quantity', quantity, "
                     f"'units', units, 'billPeriodMonths', billPeriodMonths)")

ENRICHED_JSON = (f"json_object('channel', channel, 'dateOfBirth', {_json_ms_date('dateOfBirth')}, "
                 f"'country', {_json_text('country')}, 'eventTime', epoch_ms(eventTime), "
                 f"'eventTypeName', eventTypeName, 'subscriptionID', subscriptionID, "
                 f"'accountID', accountID, 'product', product, 'subscriptionStartDate', "
                 f"{_json_ms_date('subscriptionStartDate')}, 'subscriptionEndDate', "
                 f"{_json_ms_date('subscriptionEndDate')}, 'mrr', mrr, 'quantity', quantity, "
                 f"'units', units, 'billPeriodMonths', billPeriodMonths)")


def with_ctes(*fragments: str) -> str:
    """One WITH clause holding the given CTE fragments, in order."""
    return "WITH " + ",\n".join(fragments) + "\n"


ALL_TABLES = (ACCOUNTS, SUBSCRIPTIONS, EVENT_TYPES, EVENTS, CURRENT)
