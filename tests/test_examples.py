"""Tests for operator semantics on inputs small enough to verify by hand."""

import json

import numpy as np
import pytest
from pyspark.sql.types import StructType

from tests.support.compare import assert_same_rows
from tests.support.odd_rows import timestamp_at, encode_event
from tuneloom.model.catalogue import Catalogue
from tuneloom.model.network import Architecture, Network
from tuneloom.model.serving import build_display_view, resolve, build_responses
from tuneloom.model.store import Model
from tuneloom.operators import cache, dictionaries, features, metadata, popularity
from tuneloom.operators.events import decode_records, normalize_events
from tuneloom.operators.interactions import listens_to_interactions, parse_listen_lines
from tuneloom.operators.ratings import count_plays, with_ratings
from tuneloom.operators.requests import parse_requests
from tuneloom.recommender import Recommender
from tuneloom.sources.tables import SCHEMAS
from tuneloom.workspace import create_small_dataframe

DAY = 24 * 3600


@pytest.fixture(scope="module")
def table(spark):
    """Return a factory that builds a DataFrame from a table name or DDL schema and row tuples.

    Tuples may omit trailing columns.
    """

    def make_df(name_or_ddl, *rows):
        schema = SCHEMAS.get(name_or_ddl, name_or_ddl)
        columns = StructType.fromDDL(schema).fieldNames()
        return create_small_dataframe(
            spark, (dict(zip(columns, row)) for row in rows), schema
        )

    return make_df


@pytest.fixture(scope="module")
def plays(table):
    """Return a factory for listens, where `ann="aab"` means ann played a twice and b once."""

    def make_plays(**histories):
        pairs = (
            (user, track) for user, tracks in histories.items() for track in tracks
        )
        return table("user_id string, track_id string", *pairs)

    return make_plays


@pytest.fixture(scope="module")
def events(table):
    """Return a factory for decoded records from (seconds, event) pairs in arrival order."""

    def make_events(*timed_events):
        rows = (
            (
                seq,
                "sender",
                timestamp_at(seconds),
                timestamp_at(seconds),
                encode_event(event),
            )
            for seq, (seconds, event) in enumerate(timed_events)
        )
        return decode_records(table("stream_records", *rows))

    return make_events


@pytest.fixture(scope="module")
def requests(table):
    """Return a factory for parsed requests from (seconds, request) pairs, with IDs from 0."""

    def make_requests(*timed_requests):
        rows = (
            (n, timestamp_at(seconds), json.dumps(request))
            for n, (seconds, request) in enumerate(timed_requests)
        )
        return parse_requests(table("rec_requests", *rows))

    return make_requests


@pytest.fixture(scope="module")
def model(table):
    """Return a one-factor model where ann ranks the tracks a, b, c, d and bob d, b, c, a."""
    users_df = table("model_users", (3, "ann", [1], []), (8, "bob", [-1], []))
    track_factors = {"a": 2, "b": 0, "c": 0, "d": -1}
    track_rows = [
        (n, track_id, [factor], [])
        for n, (track_id, factor) in enumerate(track_factors.items())
    ]
    network = Network(Architecture(1, 0, ()), np.array([1.0, 0.0]))
    return Model(users_df, table("model_tracks", *track_rows), network, "tiny")


def test_listen_line_requires_six_fields_after_stripping(table):
    expected = {
        b"u\t1\ta\tA\tt\tT": True,
        b"u\t1\ta\tA\tt": False,
        b"u\t1\ta\tA\tt\tT\tmore": True,
        b"u\t1\ta\tA\t\tT": True,
        b"u\t1\ta\tA\tt\t": False,
    }
    lines_df = table("number int, line binary", *enumerate(expected))
    assert_same_rows(
        parse_listen_lines(lines_df).select("number", "kept"),
        enumerate(expected.values()),
    )


def test_track_name_variants_share_one_index(table):
    name_variants = [
        ("u", None, None, "Band", "t", name) for name in ("song", "Song", "", None)
    ]
    tracks = dictionaries.index_tracks(
        listens_to_interactions(table("listens", *name_variants))
    )
    assert_same_rows(tracks.rows, [("t", "Song", "Band", 3, 0)])


def test_tracks_are_indexed_by_first_appearance(plays):
    _, tracks = dictionaries.index_by_first_appearance(plays(ann="bc", bob="ab"))
    assert_same_rows(tracks.rows, [("b", 0), ("c", 1), ("a", 2)])


def test_ratings_scale_logarithmically_with_play_count(plays):
    ratings_df = with_ratings(count_plays(plays(ann="abbb", bob="c" * 7)))
    expected = [("a", 1 / 3), ("b", 2 / 3), ("c", 1.0)]
    assert_same_rows(ratings_df.select("track_id", "normalized_rating"), expected)


def test_popular_recommendations_exclude_played_tracks(plays):
    recommendations_df = popularity.top_popular_unplayed(
        count_plays(plays(ann="aaab", bob="d", cy="abcd")), 2
    )
    expected = [("ann", 1, "d"), ("ann", 2, "c"), ("bob", 1, "a"), ("bob", 2, "b")]
    assert_same_rows(recommendations_df.drop("play_count"), expected)


def test_upsert_fills_missing_names_without_overwriting(table):
    existing_df = table(
        "track_metadata", ("full", "A", "T"), ("half", "", "T"), ("blank", "", None)
    )
    updates_df = table(
        "track_metadata", ("full", "a", "t"), ("half", "a", "t"), ("blank",), ("new",)
    )
    expected = [
        ("full", "A", "T", "unchanged"),
        ("half", "a", "T", "updated"),
        ("blank", "", None, "unchanged"),
        ("new", None, None, "inserted"),
    ]
    assert_same_rows(metadata.upsert_track_names(existing_df, updates_df), expected)


def test_features_use_arrival_order_over_event_time(table, events):
    events_df = events(
        (0, {"user_id": "ann", "track_id": "new", "timestamp": 200}),
        (1, {"user_name": "ann", "recording_msid": "old", "listened_at": "100"}),
    )
    updated_df = features.apply_listens(
        table("user_features"), normalize_events(events_df)
    )
    columns = ["last_track", "last_listened", "listen_count"]
    assert_same_rows(updated_df.select(columns), [("old", "100", 2)])


@pytest.mark.parametrize(("silence", "count"), [(30 * DAY - 1, 3), (30 * DAY, 2)])
def test_listen_count_resets_after_thirty_days_of_inactivity(
    table, events, silence, count
):
    listen = {"user_id": "ann", "track_id": "a"}
    events_df = normalize_events(
        events((0, listen), (silence, listen), (silence + 1, listen))
    )
    updated_df = features.apply_listens(table("user_features"), events_df)
    assert_same_rows(updated_df.select("listen_count"), [(count,)])


def test_history_keeps_last_hundred_events_by_arrival(table, events):
    events_df = events(*((0, {"user_id": "ann", "timestamp": -n}) for n in range(105)))
    (profile,) = features.extend_histories(table("user_features"), events_df).collect()
    assert profile.listen_count == 105
    assert [listen.ts for listen in profile.recent_tracks] == [
        -n for n in range(5, 105)
    ]


def test_cache_is_invalidated_by_one_hour_ttl_listen_or_refresh(requests, events):
    ann = {"user_id": "ann"}
    requests_df = requests(
        (0, ann),
        (3599.9, ann),
        (3600, ann),
        (4000, ann),
        (4001, ann | {"refresh": True}),
    )
    actions_df = cache.requests_to_cache_actions(requests_df, "n_recommendations")
    classified_df = cache.classify_cache_requests(
        cache.with_listen_actions(actions_df, events((4000, ann)))
    )
    expected_misses = [True, False, True, True, True]
    assert_same_rows(
        classified_df.select("request_id", "miss"), enumerate(expected_misses)
    )


def test_response_contains_top_non_excluded_tracks(model, requests):
    requests_df = requests(
        (
            0,
            {
                "user_id": "ann",
                "exclude_items": ["a", "unknown"],
                "user_history": ["a"],
            },
        ),
        (0, {"user_id": "ann", "user_idx": 8, "n_recommendations": 2}),
        (0, {"user_id": "stranger", "n_recommendations": 1}),
        (0, {"user_id": "bob", "n_recommendations": 0}),
        (0, {"n_recommendations": 1}),
    )
    responses_df = build_responses(
        Catalogue(model), resolve(requests_df, model.users, model.tracks)
    )
    assert_same_rows(
        responses_df.select(
            "request_id", "user_idx", "num_excluded", "recommendations.track_id"
        ),
        [
            (0, 3, 1, ["b", "c", "d"]),
            (1, 8, 0, ["d", "b"]),
            (2, 3, 0, ["a"]),
            (3, 8, 0, []),
        ],
    )


def test_held_out_track_ranks_last_among_ties(model, plays):
    ranks_df = Recommender(model).rank_new_plays(
        plays(ann="a"), plays(ann="abz", bob="d", cy="a")
    )
    assert_same_rows(ranks_df.drop("score"), [("ann", "b", 2, 2), ("bob", "d", 1, 3)])


def test_display_view_falls_back_to_track_id_without_metadata(model, table):
    metadata_df = table("track_metadata", ("a", "Band", "Song"))
    view_df = build_display_view(
        Catalogue(model), table("user_features", ("cy", "z")), metadata_df, depth=2
    )
    assert_same_rows(
        view_df.filter("cold_start").select(
            "user_id", "rank", "artist", "track_name", "score_text"
        ),
        [("cy", 1, "Band", "Song", "0.8808"), ("cy", 2, "Unknown", "b", "0.5000")],
    )
