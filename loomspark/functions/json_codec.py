"""JSON record codecs as column expressions.

Decoding parses each value once.  Integer fields are read natively, so a
string where a number belongs (``"5"``), a decimal (``5.0``) or an
out-of-range integer reads as null and the record is invalid; text and
optional fields are read as VARIANT and their JSON type is checked, so a
number where text belongs is caught rather than silently turned into text.  Optional fields accept three "no value" forms: the field is
absent, JSON ``null``, or -- for text fields such as ``country`` -- the marker
object ``{"waived":true}``.

Encoding writes the compact form the application publishes: declared field
order, no white space, epoch-millisecond times, explicit ``null`` for empty
integers and the waived marker for empty text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomspark.functions import time as T

# Field kinds.  Required kinds make the record invalid when absent or null.
INT = "int"                  # JSON integer within 32-bit range
STRING = "string"            # JSON string
DATE = "date"                # JSON integer epoch ms -> UTC calendar date
TIMESTAMP = "timestamp"      # JSON integer epoch ms -> instant
OPT_INT = "opt_int"          # absent, null or 32-bit JSON integer
OPT_TEXT = "opt_text"        # absent, null, {"waived":true} or JSON string

_SPARK_TYPE = {INT: "int", STRING: "string", DATE: "date", TIMESTAMP: "timestamp",
               OPT_INT: "int", OPT_TEXT: "string"}

# Marker the application writes in place of an empty optional text field.
WAIVED_MARKER = '{"waived":true}'


@dataclass(frozen=True)
class RecordSpec:
    """Name and ordered (field, kind) list of one record type."""

    name: str
    fields: tuple[tuple[str, str], ...]

    @property
    def columns(self) -> list[str]:
        return [f for f, _ in self.fields]

    def ddl(self) -> str:
        return ", ".join(f"{f} {_SPARK_TYPE[k]}" for f, k in self.fields)


ACCOUNT = RecordSpec("account", (
    ("id", INT), ("channel", STRING), ("dateOfBirth", DATE), ("country", OPT_TEXT)))
SUBSCRIPTION = RecordSpec("subscription", (
    ("id", INT), ("accountID", INT), ("product", STRING), ("startDate", DATE),
    ("endDate", DATE), ("mrr", OPT_INT), ("quantity", OPT_INT), ("units", OPT_INT),
    ("billPeriodMonths", INT)))
EVENT_TYPE = RecordSpec("event type", (("eventTypeID", INT), ("eventTypeName", STRING)))
EVENT = RecordSpec("event", (("accountID", INT), ("eventTime", TIMESTAMP), ("eventTypeID", INT)))
ENRICHED_EVENT = RecordSpec("enriched event", (
    ("channel", STRING), ("dateOfBirth", DATE), ("country", OPT_TEXT),
    ("eventTime", TIMESTAMP), ("eventTypeName", STRING), ("subscriptionID", INT),
    ("accountID", INT), ("product", STRING), ("subscriptionStartDate", DATE),
    ("subscriptionEndDate", DATE), ("mrr", OPT_INT), ("quantity", OPT_INT),
    ("units", OPT_INT), ("billPeriodMonths", INT)))

_PARSED = "_parsed_value"
_OUTER = "_parsed_whole"

# How each kind is read by the single JSON parse: integers and epoch
# milliseconds natively (a string, decimal or out-of-range number reads as
# null), text and optional fields as VARIANT so their JSON type can be checked.
_WIRE_TYPE = {INT: "int", STRING: "variant", DATE: "bigint", TIMESTAMP: "bigint",
              OPT_INT: "variant", OPT_TEXT: "variant"}


def wire_schema(spec: RecordSpec, between: str = " ") -> str:
    """DDL schema the single JSON parse reads a record with."""
    return ", ".join(f"`{f}`{between}{_WIRE_TYPE[k]}" for f, k in spec.fields)


def _field_value_and_check(field: str, kind: str) -> tuple[Column, Column]:
    raw = F.col(f"{_PARSED}.`{field}`")
    if kind == INT:
        return raw, raw.isNotNull()
    if kind in (DATE, TIMESTAMP):
        value = T.millis_to_utc_date(raw) if kind == DATE else T.millis_to_timestamp(raw)
        return value, raw.isNotNull()
    jtype = F.expr(f"schema_of_variant({_PARSED}.`{field}`)")
    absent_or_null = raw.isNull() | (jtype == F.lit("VOID"))
    if kind == STRING:
        is_text = jtype == F.lit("STRING")
        return F.when(is_text, raw.cast("string")), is_text
    if kind == OPT_INT:
        is_int = jtype == F.lit("BIGINT")
        value = F.when(is_int, raw.try_cast("int"))
        return value, absent_or_null | (is_int & value.isNotNull())
    if kind == OPT_TEXT:
        waived = (jtype == F.lit("OBJECT<waived: BOOLEAN>")) & F.coalesce(
            F.expr(f"try_variant_get({_PARSED}.`{field}`, '$.waived', 'boolean')"), F.lit(False))
        is_text = jtype == F.lit("STRING")
        return F.when(is_text, raw.cast("string")), absent_or_null | waived | is_text
    raise ValueError(f"unknown field kind {kind!r}")


def _records(df: DataFrame, spec: RecordSpec, value_col: str) -> DataFrame:
    """Parsed records with their typed fields and a ``_valid`` column.

    The parse result is emitted through a generator: filters on decoded
    fields (including those a join infers) cannot be pushed below it, so each
    value is parsed exactly once instead of once per pushed-down predicate.
    Field conversions and checks are separate small projections above it.
    """
    kept = [c for c in df.columns if c != value_col and c not in spec.columns]
    # The value stands alone in a list inside an object of ours: text behind it, a second
    # record, or no value at all break them, where the parser alone would overlook them.
    whole = F.concat(F.lit('{"r":['), F.coalesce(value_col, F.lit("")), F.lit('],"e":1}'))
    outer = F.from_json(whole, f"r array<struct<{wire_schema(spec, ':')}>>, e int",
                        {"allowSingleQuotes": "false"})
    parsed = F.struct(outer.alias(_OUTER))
    unpacked = df.select(*[F.col(c) for c in kept], F.inline(F.array(parsed))) \
        .select(*[F.col(c) for c in kept], F.get(f"{_OUTER}.r", F.lit(0)).alias(_PARSED),
                ((F.col(f"{_OUTER}.e") == 1) & (F.size(f"{_OUTER}.r") == 1)).alias("_whole"))
    values, checks = [], []
    for field, kind in spec.fields:
        v, ok = _field_value_and_check(field, kind)
        values.append(v.cast(_SPARK_TYPE[kind]).alias(field))
        checks.append(F.coalesce(ok, F.lit(False)))
    valid = F.col("_whole") & F.col(_PARSED).isNotNull()
    for c in checks:
        valid = valid & c
    return unpacked.select(*values, *[F.col(c) for c in kept],
                           F.coalesce(valid, F.lit(False)).alias("_valid"))


def with_decoded(df: DataFrame, spec: RecordSpec, value_col: str = "value",
                 valid_col: str = "_valid") -> DataFrame:
    """Typed fields of ``spec``, the other input columns and a non-null
    boolean validity column, one row per input row."""
    return _records(df, spec, value_col).withColumnRenamed("_valid", valid_col)


def decode_strict(df: DataFrame, spec: RecordSpec, value_col: str = "value") -> DataFrame:
    """Typed records; the job fails on the first invalid value.

    The check is a filter that is true or raises, so column pruning cannot
    drop it.
    """
    where = [c for c in ("partition_id", "log_offset") if c in df.columns]
    parts = [F.lit(f"invalid {spec.name} record")]
    for c in where:
        parts += [F.lit(f" {c}="), F.coalesce(F.col(c).cast("string"), F.lit("null"))]
    check = F.when(F.col("_valid"), F.lit(True)).otherwise(
        F.raise_error(F.concat(*parts)).cast("boolean"))
    return _records(df, spec, value_col).filter(check).drop("_valid")


def decode_lenient(df: DataFrame, spec: RecordSpec, value_col: str = "value") -> DataFrame:
    """Typed records; invalid values are skipped without failing."""
    return _records(df, spec, value_col).filter(F.col("_valid")).drop("_valid")


def encode_json(spec: RecordSpec, columns: dict[str, Column] | None = None) -> Column:
    """Compact JSON text of a record, fields in declared order.

    ``columns`` maps a field to the column holding it (default: the column of
    the same name).  Empty optional integers are written as ``null``; empty
    optional text as the waived marker.
    """
    columns = columns or {}
    parts = []
    for field, kind in spec.fields:
        c = columns.get(field, F.col(field))
        if kind == DATE:
            c = T.date_to_millis(c)
        elif kind == TIMESTAMP:
            c = T.timestamp_to_millis(c)
        elif kind == OPT_TEXT:
            c = F.when(c.isNull(), F.parse_json(F.lit(WAIVED_MARKER))).otherwise(
                c.cast("variant"))
        parts.append(c.alias(field))
    return F.to_json(F.struct(*parts), {"ignoreNullFields": "false"})


def record_key(id_col: Column) -> Column:
    """Record key of a topic: the decimal text of an id."""
    return id_col.cast("string")
