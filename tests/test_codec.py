"""JSON decoding strictness, lenient skipping and encode/decode round trips."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from conftest import sf_dir
from loomspark.functions import json_codec as J
from loomspark.plans import codecs, inputs

# made-up account values: valid ones first, then invalid ones
VALID = [
    '{"id":1,"channel":"web","dateOfBirth":-922752000000,"country":"AU"}',
    '{"country":{"waived":true},"dateOfBirth":0,"id":2,"channel":"x","source":"crm"}',
    '{"id":3,"channel":" Web ","dateOfBirth":79200000,"country":null}',
    '{"id":4,"channel":"é","dateOfBirth":1,"country":""}',
    '{"id":5,"channel":"a","dateOfBirth":2}',
]
INVALID = [
    '{"id":"6","channel":"a","dateOfBirth":0}', '{"id":6.0,"channel":"a","dateOfBirth":0}',
    '{"id":2147483648,"channel":"a","dateOfBirth":0}', '{"id":6,"channel":6,"dateOfBirth":0}',
    '{"id":6,"channel":"a"}', '{"id":6,"channel":"a","dateOfBirth":"2020-01-01T00:00:00Z"}',
    '{"id":6,"channel":"a","dateOfBirth":0,"country":7}',
    '{"id":6,"channel":"a","dateOfBirth":0,"country":{"waived":false}}',
    '{"id":6,"channel":"a","dateOfBirth":0', "plain text", "", None, "[1,2]",
]


def _frame(spark, values):
    return spark.createDataFrame([(v, 0, i) for i, v in enumerate(values)],
                                 "value string, partition_id int, log_offset bigint")


def test_lenient_keeps_only_valid(spark):
    rows = J.decode_lenient(_frame(spark, VALID + INVALID), J.ACCOUNT).collect()
    assert sorted(r.id for r in rows) == [1, 2, 3, 4, 5]
    by_id = {r.id: r for r in rows}
    assert by_id[2].country is None and by_id[3].country is None and by_id[5].country is None
    assert by_id[4].country == "" and by_id[3].channel == " Web "
    assert str(by_id[1].dateOfBirth) == "1940-10-05"
    assert str(by_id[3].dateOfBirth) == "1970-01-01"


def test_strict_accepts_valid(spark):
    assert J.decode_strict(_frame(spark, VALID), J.ACCOUNT).count() == len(VALID)


@pytest.mark.parametrize("bad", INVALID)
def test_strict_fails_on_each_invalid(spark, bad):
    with pytest.raises(PySparkException):
        J.decode_strict(_frame(spark, VALID + [bad]), J.ACCOUNT).collect()


def test_strict_check_survives_pruning(spark):
    df = J.decode_strict(_frame(spark, VALID + ['{"id":"x"}']), J.ACCOUNT)
    with pytest.raises(PySparkException):
        df.select(F.lit(1)).count()


def test_encode_form(spark):
    df = J.decode_strict(_frame(spark, VALID), J.ACCOUNT).select(
        "id", J.encode_json(J.ACCOUNT).alias("v"))
    got = {r.id: r.v for r in df.collect()}
    assert got[1] == '{"id":1,"channel":"web","dateOfBirth":-922752000000,"country":"AU"}'
    assert got[2] == '{"id":2,"channel":"x","dateOfBirth":0,"country":{"waived":true}}'
    assert got[3] == '{"id":3,"channel":" Web ","dateOfBirth":0,"country":{"waived":true}}'
    assert got[4] == '{"id":4,"channel":"é","dateOfBirth":0,"country":""}'


@pytest.mark.parametrize("topic,fn", [
    ("account_topic", codecs.encode_accounts), ("subscription_topic", codecs.encode_subscriptions)])
def test_round_trip_law(spark, topic, fn):
    folder = sf_dir("0.01")
    spec = inputs.TOPIC_SPECS[topic]
    decoded = inputs.decoded(spark, folder, topic).select("partition_id", "log_offset", *spec.columns)
    encoded = fn(spark, folder)
    again = J.decode_strict(encoded.drop("key"), spec).select(
        "partition_id", "log_offset", *spec.columns)
    assert decoded.exceptAll(again).count() == 0 and again.exceptAll(decoded).count() == 0
