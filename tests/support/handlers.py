"""Record-at-a-time reference implementations of the stream and request handlers."""

from tests.support.tables import to_epoch_seconds, get_typed_field

MONTH, HOUR = 30 * 24 * 3600, 3600
_EMPTY_PROFILE = dict.fromkeys(
    "last_track last_artist last_listened updated_at listen_count ttl recent_tracks".split()
)


def simulate_serving(
    requests, events=(), size_field="n_recommendations", allow_refresh=True
):
    """Return a mapping from served request ID to its cache entry, and the final cache state."""
    actions = [(row["arrived_at"], 0, 0, row["event"]) for row in events]
    actions += [
        (row["received_at"], 1, row["request_id"], row["request"]) for row in requests
    ]
    served, cache = {}, {}
    for timestamp, is_request, request_id, payload in sorted(
        actions, key=lambda action: action[:3]
    ):
        user_id = get_typed_field(payload, "user_id", str)
        now = to_epoch_seconds(timestamp)
        if user_id and is_request:
            refresh = allow_refresh and get_typed_field(payload, "refresh", bool)
            if refresh or user_id not in cache or cache[user_id]["made"] + HOUR <= now:
                size = max(get_typed_field(payload, size_field, int, 10), 0)
                cache[user_id] = {
                    "user": user_id,
                    "by": request_id,
                    "made": now,
                    "size": size,
                }
            served[request_id] = cache[user_id]
        else:
            cache.pop(user_id, None)
    return served, cache
