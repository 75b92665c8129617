"""Tests for JSON message encoding and decoding, and for folder-backed and Kafka topics."""

import json
from datetime import datetime

import pytest
from pyspark.sql.functions import lit

from primaledger.plans.jobs.publisher import encode_messages, publish
from primaledger.schema import ENVELOPE_SCHEMA, MESSAGE_KEYS
from primaledger.sources.messages import decode
from primaledger.sources.topics import FolderTopic, KafkaTopic, to_envelopes, topic_at
from tests import plain
from tests.comparison import rows_of


def test_conformed_rows_round_trip_through_json_payloads(spark, data_dir):
    expected = {
        row["row_no"]: {"ingested_at": "2025-01-06T09:30:00.000001"}
        | plain.to_message_record(row)
        for row in plain.table(data_dir, "income_text")
    }
    messages = encode_messages(spark, str(data_dir)).collect()
    assert sorted(message.row_no for message in messages) == sorted(expected)
    for message in messages:
        fields = expected[message.row_no]
        assert json.loads(message.payload) == {
            MESSAGE_KEYS[k]: v for k, v in fields.items()
        }
        assert {name: message[name] for name in MESSAGE_KEYS} == fields


def test_publish_fills_missing_fields_and_drops_unknown_fields(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    raw_df = spark.createDataFrame([("7", "x")], ["income_id", "remark"])
    assert publish(raw_df, topic, datetime(2025, 1, 6)) == 1
    payload = json.loads(topic.read(spark).first().payload)
    assert list(payload) == list(MESSAGE_KEYS.values())
    assert list(payload.values()) == [
        "2025-01-06T00:00:00.000000",
        "7",
        *[""] * 6,
        *[0.0] * 3,
        "",
    ]


@pytest.mark.parametrize("fields", [list(MESSAGE_KEYS), ["insurer", "amount"], []])
def test_truncated_payloads_decode_to_null_fields(spark, fields):
    record = {
        "Nombre_Aseguradora": 'A"ñ',
        "Valor_Gastos": "5",
        "Otro": [{}],
        "Monto_Poliza": 12.5,
    }
    payload = json.dumps(record).encode()
    prefixes = [(payload[:length],) for length in range(len(payload) + 1)]
    *truncated, complete = decode(
        spark.createDataFrame(prefixes, "payload binary"), fields
    ).collect()
    assert {message[1:] for message in truncated} == {(False, *[None] * len(fields))}
    expected = {"insurer": 'A"ñ', "amount": 12.5}
    assert complete[1:] == (True, *map(expected.get, fields))


def test_folder_topic_assigns_unique_partition_offset_pairs(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    for num_partitions in (3, 2):
        topic.send(
            spark.range(0, 30, 1, num_partitions).select(lit("{}").alias("payload"))
        )
    assert (
        topic.read(spark).select("topic_partition", "log_offset").distinct().count()
        == 60
    )


def test_topic_uri_parsing():
    # The broker hostnames are placeholders.
    assert topic_at("kafka://one:9092,two:9092/income") == KafkaTopic(
        "one:9092,two:9092", "income"
    )
    assert topic_at("hdfs:///topics/income") == FolderTopic("hdfs:///topics/income")
    with pytest.raises(ValueError):
        topic_at("kafka://one:9092")


def test_kafka_options():
    topic = KafkaTopic("one:9092", "income", options={"kafka.security.protocol": "SSL"})
    common_options = {
        "kafka.bootstrap.servers": "one:9092",
        "kafka.security.protocol": "SSL",
    }
    expected_read_options = common_options | {
        "subscribe": "income",
        "startingOffsets": "earliest",
    }
    assert topic.write_options == common_options | {"topic": "income"}
    assert topic.read_options.items() >= expected_read_options.items()


def test_kafka_records_are_converted_to_envelopes(spark):
    kafka_df = spark.sql(
        """SELECT NULL AS key, binary('{}') AS value, 'income' AS topic, 2 AS partition,
                  9L AS offset, timestamp'2025-01-06 09:30:00' AS timestamp"""
    )
    envelopes_df = to_envelopes(kafka_df)
    assert envelopes_df.schema.simpleString() == ENVELOPE_SCHEMA.simpleString()
    assert rows_of(envelopes_df) == [(2, 9, datetime(2025, 1, 6, 9, 30), b"{}")]
