"""Shared SQL fragments for the DuckDB reference implementations used in tests.

Each constant defines one or more common table expressions over the tables in a data directory.
"""


def text(document: str, path: str) -> str:
    """Return SQL that extracts a JSON string field, coercing integers to strings."""
    value = f"json_extract_string({document}, '{path}')"
    return f"if(json_type({document}, '{path}') IN ('VARCHAR', 'BIGINT', 'UBIGINT'), {value}, NULL)"


def json_integer(document: str, path: str, data_type: str = "BIGINT") -> str:
    """Return SQL that extracts a JSON integer field."""
    value = f"try_cast(json_extract_string({document}, '{path}') AS {data_type})"
    return (
        f"if(json_type({document}, '{path}') IN ('BIGINT', 'UBIGINT'), {value}, NULL)"
    )


def json_boolean(document: str, path: str) -> str:
    """Return SQL that extracts a JSON boolean field."""
    value = f"json_extract_string({document}, '{path}') = 'true'"
    return f"if(json_type({document}, '{path}') = 'BOOLEAN', {value}, NULL)"


def elements(document: str, path: str) -> str:
    """Return SQL that extracts a JSON array as a list."""
    value = f"json_extract({document}, '{path}[*]')"
    return f"if(json_type({document}, '{path}') = 'ARRAY', {value}, NULL)"


def json_object(expr: str) -> str:
    """Return SQL that casts a string to JSON, or yields null if it is not a single JSON object."""
    return f"if(try(json_type({expr})) = 'OBJECT', {expr}, NULL)::JSON"


def parse_epoch_micros(expr: str) -> str:
    """Return SQL that parses an epoch-seconds or ISO 8601 string into epoch microseconds."""
    iso_pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:\d\d){2}(\.\d{1,6})?Z?"
    return rf"""CASE
        WHEN regexp_full_match({expr}, '\d{{1,10}}') THEN try_cast({expr} AS BIGINT) * 1000000
        WHEN regexp_full_match({expr}, '{iso_pattern}')
        THEN epoch_us(try_cast(rtrim({expr}, 'Z') AS TIMESTAMP)) END"""


def micros_to_seconds(microseconds: str) -> str:
    """Return SQL that truncates epoch microseconds to epoch seconds."""
    return f"epoch(date_trunc('second', make_timestamp({microseconds})))::BIGINT"


def format_epoch_micros(microseconds: str, pattern: str) -> str:
    """Return SQL that formats epoch microseconds as a string in UTC."""
    return f"strftime(make_timestamp({microseconds}), '{pattern}')"


def _json_string_columns(document: str, *names: str) -> str:
    return ", ".join(f"{text(document, f'$.{name}')} AS {name}" for name in names)


def _json_integer_columns(document: str, data_type: str, *names: str) -> str:
    return ", ".join(
        f'{json_integer(document, f"$.{name}", data_type)} AS "{name}"'
        for name in names
    )


def _json_string_array(path: str) -> str:
    return (
        f"coalesce([{text('name', '$')} FOR name IN {elements('request', path)}], [])"
    )


PAIRS_CTE = """
    valid AS (SELECT * FROM listens WHERE user_id <> '' AND track_id <> ''),
    pairs AS (SELECT user_id, track_id, count(*) AS play_count FROM valid GROUP BY ALL),
    chart AS (
        SELECT track_id, count(*) AS plays,
               row_number() OVER (ORDER BY count(*) DESC, track_id) AS place
        FROM valid GROUP BY track_id
    )"""

PLAYLISTS_CTE = f"""
    documents AS (
        SELECT file_id, folder, {format_epoch_micros("epoch_us(landed_at)", "%Y-%m")} AS month,
               {json_object("body")} AS document
        FROM playlist_files
    ), wrapped AS (
        SELECT *, coalesce({elements("document", "$.playlists")}, [document]) AS members
        FROM documents WHERE document IS NOT NULL
    ), playlists AS (
        SELECT file_id, folder, month, (place - 1)::INT AS playlist_no,
               {_json_string_columns("playlist", "name", "user_id", "collaborative")},
               {_json_integer_columns("playlist", "BIGINT", "pid", "modified_at", "duration_ms")},
               {_json_integer_columns("playlist", "INT", "num_tracks", "num_albums", "num_artists")},
               {_json_integer_columns("playlist", "INT", "num_followers", "num_edits")},
               {elements("playlist", "$.tracks")} AS tracks
        FROM (SELECT file_id, folder, month, unnest(members) AS playlist,
                     generate_subscripts(members, 1) AS place FROM wrapped)
    ), entries AS (
        SELECT file_id, folder, month, pid, name, num_followers,
               {_json_integer_columns("entry", "INT", "pos", "duration_ms")},
               {_json_string_columns("entry", "track_uri", "track_name", "artist_name")},
               {_json_string_columns("entry", "artist_uri", "album_name", "album_uri")}
        FROM (SELECT * EXCLUDE (tracks, duration_ms), unnest(tracks) AS entry FROM playlists)
    ), valid_entries AS (SELECT * FROM entries WHERE pid IS NOT NULL AND track_uri <> '')"""

EVENTS_CTE = f"""
    payloads AS (
        SELECT *, {json_object("try(decode(from_base64(data_b64)))")} AS event FROM stream_records
    ), decoded AS (
        SELECT seq, epoch_us(arrived_at) AS arrived, epoch_us(delivered_at) AS delivered, event,
               event IS NOT NULL AS readable,
               {_json_string_columns("event", "user_id", "user_name", "track_id", "recording_msid")},
               {_json_string_columns("event", "listened_at", "track_name", "artist_name", "album_name")},
               {_json_string_columns("event", "source")}, {_json_integer_columns("event", "BIGINT", "timestamp", "duration_ms")}
        FROM payloads
    ), keyed AS (
        SELECT seq, arrived, delivered, readable, artist_name,
               coalesce(nullif(user_id, ''), nullif(user_name, '')) AS user_id,
               coalesce(nullif(track_id, ''), nullif(recording_msid, '')) AS track_id,
               coalesce({parse_epoch_micros("listened_at")}, {parse_epoch_micros("timestamp::VARCHAR")}) AS stated
        FROM decoded
    ), listen_events AS (SELECT * FROM keyed WHERE user_id IS NOT NULL AND track_id IS NOT NULL)"""

REQUESTS_CTE = f"""
    envelopes AS (
        SELECT *, {json_object("payload")} AS envelope, envelope ->> '$.body' AS body
        FROM rec_requests
    ), requests AS (
        SELECT request_id, epoch_us(received_at) AS received, request IS NOT NULL AS readable,
               {_json_string_columns("request", "user_id")}, {_json_integer_columns("request", "BIGINT", "user_idx")},
               {_json_integer_columns("request", "INT", "n_recommendations", "top_n")},
               coalesce(n_recommendations, top_n, 10) AS n,
               {_json_string_array("$.exclude_items")} AS exclude_items,
               {_json_string_array("$.user_history")} AS user_history,
               coalesce({json_boolean("request", "$.include_scores")}, true) AS include_scores,
               coalesce({json_boolean("request", "$.refresh")}, false) AS refresh
        FROM (SELECT *, if(body IS NULL, envelope, {json_object("body")}) AS request FROM envelopes)
    )"""

POLLED_LISTENS_CTE = f"""
    answers AS (
        SELECT *, {elements(json_object("body"), "$.payload.listens")} AS members
        FROM poll_responses
    ), polled AS (
        SELECT fetched_at, poll_id, (place - 1)::INT AS listen_no, user_name AS user_id,
               coalesce({json_integer("item", "$.listened_at")}, {micros_to_seconds("epoch_us(fetched_at)")})
                   AS "timestamp",
               {text("item", "$.track_metadata.track_name")} AS track_name,
               {text("item", "$.track_metadata.artist_name")} AS artist_name,
               {text("item", "$.track_metadata.release_name")} AS album_name,
               {json_integer("item", "$.track_metadata.additional_info.duration_ms")} AS duration_ms,
               coalesce(
                   nullif({text("item", "$.track_metadata.additional_info.provider_id")}, ''),
                   nullif({text("item", "$.track_metadata.additional_info.recording_mbid")}, ''),
                   md5(coalesce(track_name, ''))
               ) AS track_id
        FROM (SELECT *, unnest(members) AS item, generate_subscripts(members, 1) AS place
              FROM answers)
    )"""

EPOCHS_CTE = r"""
    log_lines AS (
        SELECT DISTINCT *, regexp_extract(
            message,
            'Epoch (\d+)/\d+ - Loss: (nan|\d+\.?\d*) - HR@10: (\d+\.?\d*) - NDCG@10: (\d+\.?\d*)',
            ['epoch', 'loss', 'hr', 'ndcg']
        ) AS found
        FROM training_logs
    ), epochs AS (
        SELECT run_name, found.epoch::INT AS epoch, nullif(found.loss, 'nan')::DOUBLE AS loss,
               found.hr::DOUBLE AS hr_10, found.ndcg::DOUBLE AS ndcg_10, logged_at
        FROM log_lines WHERE found.epoch <> ''
        QUALIFY row_number() OVER (
            PARTITION BY run_name, found.epoch::INT ORDER BY logged_at DESC, log_id DESC
        ) = 1
    )"""
