"""Tests for column expressions. The malformed JSON and invalid timestamps are synthetic test data."""

import hashlib
import re
from contextlib import suppress
from datetime import date, datetime
from itertools import product

from pyspark.sql.functions import lit, struct

from pulselake.functions.columns import floor_div
from pulselake.functions.identifiers import (
    batch_id,
    batch_epoch_millis,
    batch_run_id,
    is_batch_id,
    record_id,
)
from pulselake.functions.json_text import (
    json_scalar,
    parse_variant,
    with_object,
    with_object_list,
)
from pulselake.functions.ordering import sortable_bytes
from pulselake.functions.times import (
    delay_micros,
    epoch_micros,
    from_instant,
    hour_slot,
    parse_date_prefix,
    parse_utc_time,
    time_literal,
    to_instant,
)
from tests.building import at, make_df, get_physical_plan


def evaluate_expression(spark, data_type, values, expression) -> dict:
    """Evaluate an expression over the ``value`` column and map each input value to its result."""
    return dict(
        make_df(spark, {"value": data_type}, [(value,) for value in values])
        .select("value", expression)
        .collect()
    )


def parse_texts(spark, parser, texts, fields) -> dict:
    return dict(
        parser(
            make_df(spark, {"text": "string"}, [(text,) for text in texts]),
            "out",
            "text",
            fields,
        ).collect()
    )


def test_floor_div_rounds_down_across_bigint_range(spark):
    values = (-(2**63), -1001, -1000, -1, 0, 999, 2**63 - 1)
    assert evaluate_expression(spark, "bigint", values, floor_div("value", 1000)) == {
        value: value // 1000 for value in values
    }


def test_sortable_bytes_preserves_sort_order(spark):
    schema = {"time": "timestamp_ntz", "text": "string", "number": "bigint"}
    times = (
        None,
        datetime(1969, 12, 31),
        at("03-08 02:30"),
        at("03-08 02:30:00.000001"),
    )
    texts = (
        None,
        "",
        "\x00",
        "\x00\x00",
        "\x00\x01",
        "\x01",
        "A",
        "a",
        "a\x00",
        "a ",
        "Ｗ",
        "🚀",
    )
    sorted_rows = list(product(times, texts, (None, -(2**63), -1, 0, 256, 2**63 - 1)))
    sort_keys = [
        row[0]
        for row in make_df(spark, schema, sorted_rows)
        .select(sortable_bytes(schema))
        .collect()
    ]
    assert sort_keys == sorted(set(sort_keys))


def test_time_functions_ignore_session_time_zone_dst(spark):
    in_dst_gap = at("03-08 02:30")
    in_dst_overlap = at("11-01 01:30:00.000001")
    before_epoch = datetime(1969, 12, 31, 23)
    times = (in_dst_gap, in_dst_overlap, before_epoch)
    assert evaluate_expression(spark, "timestamp_ntz", times, hour_slot("value")) == {
        time: f"{time:%Y-%m-%d/%H}" for time in times
    }
    assert evaluate_expression(
        spark, "timestamp_ntz", times, from_instant(to_instant("value"))
    ) == {time: time for time in times}
    assert evaluate_expression(
        spark, "timestamp_ntz", [before_epoch], epoch_micros("value")
    ) == {before_epoch: -3_600_000_000}


def test_parse_date_prefix_accepts_only_complete_valid_dates(spark):
    expected = dict.fromkeys(
        ("2026-02-30T10:00", "2026-6-1", "2026", " 2026-06-01", "2026-06-1T", "", None)
    )
    expected |= {
        "2026-06-01": date(2026, 6, 1),
        "2024-02-29T23:59:59-11:00": date(2024, 2, 29),
    }
    assert (
        evaluate_expression(spark, "string", expected, parse_date_prefix("value"))
        == expected
    )


def test_parse_date_prefix_matches_strict_parser_on_mutated_dates(spark):
    def parse_strict(text: str) -> date | None:
        with suppress(ValueError):
            return (
                date.fromisoformat(text)
                if re.fullmatch(r"\d{4}-\d\d-\d\d", text, re.ASCII)
                else None
            )
        return None

    texts = {"2026-11-12"}
    for _ in range(2):
        texts |= {
            text[:index] + char + text[index + 1 :]
            for text in texts
            for index in range(10)
            for char in "1-+ T\t٧"
        }
    assert evaluate_expression(spark, "string", texts, parse_date_prefix("value")) == {
        text: parse_strict(text) for text in texts
    }


def test_parse_utc_time_requires_exact_format(spark):
    expected = dict.fromkeys(
        ("2026-03-08T02:30:00", "2026-03-08T24:30:00Z", "2026-03-08T02:30:00Z\n", None)
    )
    expected["2026-03-08T02:30:00Z"] = at("03-08 02:30")
    assert (
        evaluate_expression(spark, "string", expected, parse_utc_time("value"))
        == expected
    )


def test_delay_micros_handles_utc_offsets_and_fractional_seconds(spark):
    expected = {
        "2026-06-01T11:59:59.999999+00:00": 1,
        "2026-06-01T14:00:01+02:00": -1_000_000,
        "2026-06-01T12:00:00Z": 0,
        "2026-06-01T12:00:00": None,
        "2026-06-31T12:00:00+00:00": None,
    }
    assert (
        evaluate_expression(
            spark,
            "string",
            expected,
            delay_micros("value", time_literal(at("06-01 12:00"))),
        )
        == expected
    )


def test_record_id_hashes_all_parts_and_propagates_nulls(spark):
    expected = {"é": hashlib.md5("7:é".encode()).hexdigest(), None: None}
    assert (
        evaluate_expression(spark, "string", expected, record_id(lit(7), "value"))
        == expected
    )


def test_batch_id_validation_parsing_and_generation(spark):
    valid_id = "20260601000000_1780000000007"
    expected = {
        valid_id: True,
        valid_id + "\n": False,
        valid_id[1:]: False,
        valid_id.replace("7", "٧"): False,
    }
    assert (
        evaluate_expression(spark, "string", expected, is_batch_id("value")) == expected
    )
    parts = evaluate_expression(
        spark,
        "string",
        [valid_id],
        struct(batch_run_id("value"), batch_epoch_millis("value")),
    )
    assert parts[valid_id] == ("20260601000000", 1780000000007)
    polled_at = at("05-28 20:26:40.007900")
    generated_ids = evaluate_expression(
        spark,
        "timestamp_ntz",
        [polled_at],
        batch_id(time_literal(at("06-01 00:00:00.5")), "value"),
    )
    assert generated_ids == {polled_at: valid_id}


def test_with_object_returns_null_for_malformed_or_non_object_json(spark):
    invalid_texts = (
        None,
        "",
        "null",
        "7",
        "[]",
        '[{"n": 1}]',
        '{"n": 1',
        '{"n": 1} x',
        "{},{}",
        "{'n': 1}",
        '{"n": NaN}',
    )
    invalid_texts += (
        '{"n": "x", "s": }',
        '{"n": 1},{"_end":true}',
        '{"n": 1},{"_end":true}]}',
    )
    assert parse_texts(
        spark, with_object, invalid_texts, {"n": "bigint", "s": "string"}
    ) == dict.fromkeys(invalid_texts)


def test_with_object_type_mismatch_nulls_only_that_field(spark):
    expected = {
        " {}\n": (None, None),
        '{"n": "7", "s": "kept"}': (None, "kept"),
        '{"n": {"s": "inner"}, "s": "outer"}': (None, "outer"),
        '{"n": 9223372036854775808, "s": 12}': (None, "12"),
        '{"N": 1, "n": 2, "s": [1, 2]}': (2, "[1,2]"),
    }
    assert (
        parse_texts(spark, with_object, expected, {"n": "bigint", "s": "string"})
        == expected
    )


def test_with_object_list_invalid_element_does_not_affect_others(spark):
    texts = (
        '[{"n": 1}, 5, {"n": "x"}, null, {"n": 2}]',
        "[]",
        '{"n": 1}',
        '[{"n": 1}',
        '[{"n": 1}]]',
    )
    parsed = parse_texts(spark, with_object_list, texts, {"n": "bigint"})
    assert [element and element.n for element in parsed[texts[0]]] == [
        1,
        None,
        None,
        None,
        2,
    ]
    assert [parsed[text] for text in texts[1:]] == [[], None, None, None]


def test_json_scalar_does_not_coerce_types(spark):
    expected = {
        '{"n": 7}': 7,
        '{"n": "7"}': None,
        '{"n": 7.0}': None,
        '{"n": true}': None,
        '{"n": 7}]': None,
    }
    assert (
        evaluate_expression(
            spark,
            "string",
            expected,
            json_scalar(parse_variant("value"), "$.n", "bigint"),
        )
        == expected
    )


def test_filters_do_not_duplicate_json_parsing(spark):
    df = spark.range(3).selectExpr("string(id) AS text")
    filtered_df = with_object(df, "out", "text", {"n": "bigint"}).filter(
        "out IS NOT NULL AND out.n > 0"
    )
    assert get_physical_plan(filtered_df).count("from_json") == 1
