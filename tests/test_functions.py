"""Tests for column expressions. The malformed JSON and corrupt bytes are synthetic."""

import random

from pyspark.sql.functions import col, format_string, size, struct

from tests.support.compare import assert_same_rows
from tests.support.tables import read_time, to_epoch_seconds
from tuneloom.functions.json_fields import json_fields, with_json_object
from tuneloom.functions.text import (
    decode_base64_text,
    decode_line,
    encode_base64_text,
    strip_whitespace,
)
from tuneloom.functions.times import (
    format_iso_timestamp,
    format_month,
    parse_epoch_seconds,
)
from tuneloom.operators.interactions import parse_documents, explode_playlists
from tuneloom.workspace import create_small_dataframe


def values(spark, items, data_type="string"):
    return create_small_dataframe(
        spark, ({"value": item} for item in items), f"value {data_type}"
    )


def test_line_decoding_and_stripping_match_python(spark):
    rng = random.Random(0)
    fragments = [
        b"\xff",
        b"\xe2\x82",
        b"\xf0\x9f",
        b"\xed\xa0\x80",
        b"\xc0\xaf",
        b"\xef\xbf",
        b"\xbd",
    ]
    fragments += map(
        str.encode, "a\t\r \x1c\x85\xa0\u2003\u200b\ufeff\ufffd\u20ac\U0001f3a7"
    )
    lines = [b"".join(rng.choices(fragments, k=rng.randrange(7))) for _ in range(3000)]
    text_col = strip_whitespace(decode_line(col("value")))
    cleaned_df = values(spark, lines, "binary").select("value", text_col)
    assert_same_rows(
        cleaned_df, [(line, line.decode(errors="ignore").strip()) for line in lines]
    )


def test_decodes_only_standard_base64_of_valid_utf8(spark):
    expected = {"e30=": "{}", "": "", "w6k=": "\xe9"}
    expected |= dict.fromkeys(
        ["e30", "e30 ", "e30=\n", "e30==", "-_-_", "/w==", "====", None]
    )
    expected |= dict.fromkeys(["e3 0", "e===", "e=0=", "e30=e30=", "e3*0"])
    decoded_df = values(spark, expected).select(
        "value", decode_base64_text(col("value"))
    )
    assert_same_rows(decoded_df, expected.items())


def test_long_text_round_trips_through_base64(spark):
    texts = ["", "\xe9", "\U0001f3a7 and more" * 100]
    round_trip_col = decode_base64_text(encode_base64_text(col("value")))
    assert_same_rows(values(spark, texts).select(round_trip_col), zip(texts))


def test_timestamp_parsing_and_formatting_match_reference(spark):
    texts = [
        *(
            "0",
            "9999999999",
            "12345678901",
            "-1",
            "12\n",
            " 12",
            "",
            None,
            "\u0661\u0662",
        ),
        *("2024-02-29T23:59:59.999999Z", "2023-02-29T00:00:00", "2023-03-12T02:30:00"),
        *(
            "1969-12-31T23:59:59.5",
            "2023-01-01T24:00:00",
            "2023-01-01T00:00:60",
            "2023-01-01",
        ),
        *(
            "2023-01-01 00:00:00",
            "2023-01-01T00:00:00+01:00",
            "2023-01-01T00:00:00.1234567",
        ),
        *("0000-01-01T00:00:00", "0001-01-01T00:00:00", "9999-12-31T23:59:59"),
    ]
    expected = []
    for text, ts in zip(texts, map(read_time, texts)):
        fields = (
            (to_epoch_seconds(ts), ts.isoformat()[:19], ts.isoformat()[:7])
            if ts
            else [None] * 3
        )
        expected.append((text, *fields))
    epoch_col = parse_epoch_seconds(col("value"))
    parsed_df = values(spark, texts).select(
        "value", epoch_col, format_iso_timestamp(epoch_col), format_month(epoch_col)
    )
    assert_same_rows(parsed_df, expected)


def test_json_must_be_exactly_one_object(spark):
    valid = ["{}", ' \n{"a": [1, {"b": null}]}\r\n', '{"a": 1, "a": 2}']
    invalid = ["", None, "null", "1", "[{}]", "{} {}", "{},", "{}, 1", "{}]", "{}, 0]"]
    invalid += [
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
        '{"a": 01}',
        '{"a": "\t"}',
        '{"a": "cut',
    ]
    parsed_df = with_json_object(values(spark, valid + invalid), col("value"), "object")
    assert_same_rows(parsed_df.filter("object IS NOT NULL").select("value"), zip(valid))


def test_json_type_mismatches_parse_as_null(spark):
    expected = {
        '"5"': ("5", None, None, None),
        "5": ("5", 5, None, None),
        "3000000000": ("3000000000", None, None, None),
        "1" * 25: ("1" * 25, None, None, None),
        "true": (None, None, True, None),
        '["a", 1, null, {}]': (None, None, None, ["a", "1", None, None]),
        **dict.fromkeys(["5.5", "5e0", "null", "{}"], (None,) * 4),
    }
    json_col = format_string('{"t": %1$s, "i": %1$s, "b": %1$s, "a": %1$s}', "value")
    parsed_df = with_json_object(values(spark, expected), json_col, "object")
    fields = json_fields("object", "t string, i int, b boolean, a array<string>")
    assert_same_rows(parsed_df.select("value", struct(*fields)), expected.items())


def test_parses_json_with_very_long_strings_and_numbers(spark):
    bodies = [
        '{"pid": 1, "unknown": %s, "tracks": [{"track_uri": "t"}]}' % value
        for value in (f'"{"x" * 21_000_000}"', "9" * 2000)
    ]
    playlist_files_df = values(spark, bodies).select(col("value").alias("body"))
    playlists_df = explode_playlists(parse_documents(playlist_files_df))
    assert_same_rows(playlists_df.select("pid", size("tracks")), [(1, 1)] * 2)
