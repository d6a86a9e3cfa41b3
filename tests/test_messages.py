from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timezone
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit, spark_partition_id
from pyspark.sql.streaming import DataStreamReader

from starloom.audits.messages import dead_letters, profile_json_fields
from starloom.model import SENT_SCHEMA
from starloom.sources.messages import decode_sales
from starloom.sources.topic import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    open_topic,
    to_kafka_records,
)
from tests.support import make_df, make_message, messages, values

# Synthetic payloads, deliberately malformed for these tests.
MALFORMED_MESSAGES = [
    *(None, "", " ", "null", "7", '"{}"', "[{}]", "{", '{"id": 1', '{"id": "1}'),
    *("{} x", "{}{}", "{},{}", "{}]}", '{},{"_seal":"0"}]}', "{} // note", "\xa0{}"),
    *("{'id': 1}", "{id: 1}", '{"id": 1,}', '{"id": 01}', '{"id": +1}', '{"id": .5}'),
    *(
        '{"id": NaN}',
        '{"x": Infinity}',
        '{"id": "a\tb"}',
        '{"id": "a\t}',
        '{"x": "\\q"}',
    ),
]


def topic(spark, *payloads):
    return messages(
        spark,
        *(make_message(offset, payload) for offset, payload in enumerate(payloads)),
    )


def test_payload_must_be_a_single_valid_json_object(spark):
    df = topic(
        spark,
        " {}\r\n",
        '{"_seal": "0", "corrupt": 1, "items": []}',
        *MALFORMED_MESSAGES,
    )
    assert values(decode_sales(df), "msg_offset") == [0, 1]
    assert values(profile_json_fields(df), "last_offset") == [1, 1, 1]


def test_invalid_value_nulls_only_its_own_field(spark):
    ages = [
        34,
        "34",
        " +34\xa0",
        "n/a",
        "",
        34.0,
        "3e1",
        2**31,
        True,
        [34],
        {"a": 34},
        None,
    ]
    df = topic(spark, *({"customer_age": age, "customer_id": 2**40} for age in ages))
    decoded = decode_sales(df).orderBy("msg_offset").collect()
    assert [row.customer_age for row in decoded] == [34] * 3 + [None] * 9
    assert {row.customer_id for row in decoded} == {2**40}
    assert values(dead_letters(df), "msg_offset") == [3, 5, 6, 7, 8, 9, 10]


def test_top_level_keys_match_exactly_and_duplicates_use_last_value(spark):
    df = topic(
        spark,
        '{"ID": 1, "x": {"id": 2, "id": 3}}',
        '{"id": "1", "id": 2}',
        '{"id": 1, "id": null}',
        '{"\\u0069d": 4}',
    )
    assert values(decode_sales(df), "msg_offset", "id") == [
        (0, None),
        (1, 2),
        (2, None),
        (3, 4),
    ]
    assert values(
        profile_json_fields(df), "field_name", "json_type", "is_declared", "messages"
    ) == [
        ("ID", "number", False, 1),
        ("id", "null", True, 1),
        ("id", "number", True, 2),
        ("x", "object", False, 1),
    ]


def test_json_like_strings_are_profiled_as_strings(spark):
    df = topic(
        spark,
        {"": "", "a": "{}", "b": "true", "c": '\\"', "d": "null"},
        '{"e": -1e999}',
    )
    assert values(profile_json_fields(df), "json_type") == ["number"] + ["string"] * 5


def test_non_string_values_in_string_field_decode_as_json_text(spark):
    df = topic(spark, *({"store_name": name} for name in (12, 1.5, False, [1], " é\n")))
    assert values(decode_sales(df), "store_name") == [
        " é\n",
        "1.5",
        "12",
        "[1]",
        "false",
    ]


def test_filters_do_not_duplicate_json_parsing(spark):
    sales = decode_sales(topic(spark, {})).where("store_id > 0 AND sale_quantity < 5")
    assert (
        sales._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1
    )


def test_number_in_string_field_preserves_original_format(spark):
    numbers = ["-0", "1.50", "12345678901234567890.12", "1E+3", "1e400"]
    payloads = [
        f'{{"product_price": 1e3, "store_name"\n: {number} }}' for number in numbers
    ]
    df = topic(
        spark, *payloads, {"store_name": '"store_name": 1.50'}, '{"store_name": 01}'
    )
    assert values(decode_sales(df), "msg_offset", "store_name", "product_price") == [
        *((offset, number, 1000.0) for offset, number in enumerate(numbers)),
        (5, '"store_name": 1.50', None),
    ]


def test_kafka_round_trip_uses_broker_offset_and_preserves_send_metadata(
    spark, at_scale
):
    rows = [
        (*make_message(7, {"id": "é"}, 1), 2**60, 7, "é.csv", 3),
        make_message(8, None, key=None),
    ]
    sent = make_df(spark, rows, SENT_SCHEMA)
    stored = to_kafka_records(sent).withColumns({"offset": lit(5), "partition": lit(3)})
    received = from_kafka_records(stored, partitions=4)
    assert values(received) == values(sent.withColumn("msg_offset", lit(23)))
    with pytest.raises(Exception, match="more than the 3 partitions"):
        from_kafka_records(stored, partitions=3).collect()


def test_each_key_is_written_to_kafka_by_one_task_in_send_order(spark, at_scale):
    sent = messages(
        spark, *(make_message(n, f"{n:03}", key=f"k{n % 5}") for n in range(200))
    )
    records = to_kafka_records(sent.repartition(7)).select(
        "key", spark_partition_id(), "value"
    )
    by_key_and_task = defaultdict(list)
    for key, task, value in records.collect():
        by_key_and_task[key, task].append(value)
    assert len(by_key_and_task) == 5 and all(
        payloads == sorted(payloads) for payloads in by_key_and_task.values()
    )


def test_records_from_external_producers_are_ordered_by_offset_then_partition(spark):
    now = datetime.now(timezone.utc)
    records = make_df(
        spark,
        [
            (b"c", None, None, now, 1, 0),
            (b"b", None, [], now, 0, 1),
            (b"a", None, [], now, 0, 0),
        ],
        "key binary, value binary, headers array<struct<key: string, value: binary>>, "
        "timestamp timestamp, offset bigint, partition int",
    )
    sorted_rows = values(
        from_kafka_records(records, partitions=2), "msg_offset", "msg_key"
    )
    assert [key for _, key in sorted_rows] == ["a", "b", "c"]


def test_kafka_connector_receives_user_options_and_reliable_delivery_defaults(spark):
    topic = KafkaTopic(spark, "broker:9092", "sales", {"kafka.retries": "9"})
    with mock.patch.object(DataFrameWriter, "options") as options:
        topic.publish(messages(spark, make_message(1, {})), "load")
    expected = {"topic": "sales", "kafka.acks": "all", "kafka.retries": "9"}
    assert expected.items() <= options.call_args.kwargs.items()

    with mock.patch.object(DataStreamReader, "options") as options:
        topic.stream()
    expected = {
        "subscribe": "sales",
        "startingOffsets": "earliest",
        "includeHeaders": "true",
    }
    assert expected.items() <= options.call_args.kwargs.items()


def test_open_topic_parses_uris(spark):
    assert open_topic(spark, "kafka://a:1,b:2/sales") == KafkaTopic(
        spark, "a:1,b:2", "sales"
    )
    assert open_topic(spark, "hdfs:///topics/sales") == FolderTopic(
        spark, "hdfs:///topics/sales"
    )
    with pytest.raises(ValueError):
        open_topic(spark, "kafka://a:1")
