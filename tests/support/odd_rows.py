"""Edge-case rows to append to the sample tables. All rows, even corrupt ones, are synthetic."""

import base64
import io
import json
import tarfile
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

FIRST_ID = 10**15
START_TIME = datetime(2024, 3, 31, 22, tzinfo=UTC)


def timestamp_at(seconds):
    """Return the timestamp `seconds` after `START_TIME`."""
    return START_TIME + timedelta(seconds=seconds)


def encode_event(event):
    """Encode an event or raw bytes as a base64 stream record payload."""
    raw = event if isinstance(event, bytes) else json.dumps(event).encode()
    return base64.b64encode(raw).decode()


def make_tar_gz(members):
    """Build an in-memory tar.gz archive from a mapping of file names to contents."""
    buffer = io.BytesIO()
    with tarfile.open(fileobj=buffer, mode="w:gz") as archive:
        for name, content in members.items():
            info = tarfile.TarInfo(name)
            info.size = len(content)
            archive.addfile(info, io.BytesIO(content))
    return buffer.getvalue()


def _make_listens():
    return [
        (None,) * 6,
        ("",) * 6,
        (" ",) * 6,
        ("odd", "2023-02-30T00:00:00Z", "#a", "back\\slash", "odd-track", '"unclosed'),
        ("odd", "2023-03-12T02:30:00", "#a", "carriage\rreturn", "odd-track", "null\r"),
        ("odd", "12345678901", "a", "\0", "Odd-Track", "\\N"),
        ("#odd", "0", "a", None, '"odd" ', "\U0001f3a7"),
        ("\U0001f3a7", "2023-12-31T23:59:59.999999Z", "a", "", "\uff5e", None),
        ("\uff5e", "2023-1-1T0:0:0", "a", "", "\U0001f3a7", None),
        ("user_id", "ts", "artist_id", "artist_name", "track_id", "track_name"),
        *[("odd", "1700000000", "a", "Odd Artist", "on-repeat", "Again")] * 4200,
    ]


def _make_playlist_files():
    entries = [
        None,
        7,
        {},
        {"pos": "1", "track_uri": 12, "track_name": True, "duration_ms": 2**40},
    ]
    bodies = [
        json.dumps({"pid": -5, "name": 3, "collaborative": False, "tracks": entries}),
        json.dumps({"playlists": [None, {"pid": "9", "tracks": [{"track_uri": "x"}]}]}),
        json.dumps(
            {
                "playlists": [],
                "pid": 1,
                "Name": 1.5,
                "a.b": [[1, None]],
                "name": {"x": 1},
            }
        ),
        json.dumps(
            {"playlists": "none", "pid": 2**40, "tracks": [{"track_uri": "odd-track"}]}
        ),
        "{}",
        '{"pid": 1, "tracks": []} trailing',
        '[{"pid": 1}]',
    ]
    return [
        (
            FIRST_ID + index,
            "full" if index % 2 else "derived",
            "../same.json",
            timestamp_at(0),
            body,
        )
        for index, body in enumerate(bodies)
    ]


def _make_poll_responses():
    listens = [None, {}, {"listened_at": "1", "track_metadata": {"track_name": 5}}]
    bodies = [json.dumps({"payload": {"listens": listens}})] * 2 + [
        '{"payload": {"listens": {}}}'
    ]
    return [
        (FIRST_ID - index, "odd", timestamp_at(0), body)
        for index, body in enumerate(bodies)
    ]


def _make_stream_records():
    month_seconds = 30 * 24 * 3600
    timed_events = [
        (0, {}),
        (0, {"user_id": "odd", "track_id": "twin", "listened_at": "", "timestamp": 17}),
        (
            0.5,
            {
                "user_id": 42,
                "track_id": 7,
                "timestamp": "17",
                "processed_at": "old",
                "x": None,
            },
        ),
        (
            10,
            {"user_id": "", "user_name": "odd", "recording_msid": "m", "timestamp": -5},
        ),
        (
            20,
            {
                "user_id": "odd",
                "track_id": ["t"],
                "artist_name": "",
                "duration_ms": 1.5,
            },
        ),
        (30, {"user_id": True, "track_id": "t"}),
        (40, b'{"user_id": "odd", "track_id": "t"} {}'),
        (50, b'{"user_id": "odd\xff", "track_id": "t"}'),
        (10 + month_seconds, {"user_id": "odd", "track_id": "after a month"}),
        (5, {"user_id": "odd", "track_id": "clock went back"}),
    ]
    return [
        (
            FIRST_ID + index,
            "odd",
            timestamp_at(seconds),
            timestamp_at(seconds + 1.0009),
            encode_event(event),
        )
        for index, (seconds, event) in enumerate(timed_events)
    ]


def _make_requests(known_track):
    base_request = {"user_id": "odd"}
    mixed_type_items = [known_track, None, 5, {}]
    timed_payloads = [
        (20, base_request | {"n_recommendations": 2, "top_n": 3}),
        (20, base_request | {"n_recommendations": 4}),
        (3619.9, {"body": json.dumps(base_request), "user_id": "ignored"}),
        (3620, {"body": base_request | {"n_recommendations": 0, "top_n": -1}}),
        (
            3621,
            base_request
            | {"body": None, "refresh": "true", "include_scores": 0, "top_n": "5"},
        ),
        (
            3622,
            base_request
            | {"refresh": True, "n_recommendations": 2**31 - 1, "top_n": 2**31 - 1},
        ),
        (
            0,
            {
                "user_idx": FIRST_ID,
                "exclude_items": mixed_type_items,
                "user_history": "x",
            },
        ),
        (0, {"user_id": "", "user_history": ["twin", "twin"]}),
        (0, {"user_id": 1.5}),
        (0, {"body": {"user_id": "wrapped", "n_recommendations": 5.0}}),
        (0, {"body": 5}),
        (0, {"body": ""}),
    ]
    return [
        (FIRST_ID - index, timestamp_at(seconds), json.dumps(payload))
        for index, (seconds, payload) in enumerate(timed_payloads)
    ]


def _make_training_logs():
    def format_line(epoch, hit_rate):
        return f"Epoch {epoch}/99 - Loss: nan - HR@10: {hit_rate} - NDCG@10: 0"

    runs = {
        "never scores": [format_line(epoch, 0) for epoch in range(1, 12)],
        "creeps up": [
            format_line(epoch, f"{0.5 + epoch * 0.00002:.5f}") for epoch in range(1, 12)
        ],
        "starts late": [format_line(40, 0), format_line(41, 1)],
        "chatter": ["Loss: x Loss: .5 HR@10: 1.2.3 HR@10: 4 NDCG@10: .", "Loss: 7."],
    }
    messages = [(run, message) for run, lines in runs.items() for message in lines]
    messages += [("crashes", "12:00:00 - trainer - ERROR - Run failed")] * 2
    rows = [
        (FIRST_ID + index, run, timestamp_at(0), text)
        for index, (run, text) in enumerate(messages)
    ]
    return rows + rows[-1:]
