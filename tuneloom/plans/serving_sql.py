"""The feature lookup restated in DuckDB SQL, for tests to compare with."""

from tuneloom.plans.inputs_sql import REQUESTS_CTE

ATTACH_USER_FEATURES = f"""
    WITH {REQUESTS_CTE}
    SELECT request_id, user_id, profile.user_id IS NOT NULL AS has_profile, last_track, last_artist,
           listen_count, if(last_track <> '', [last_track], []) AS exclude_items
    FROM requests LEFT JOIN user_features profile USING (user_id) WHERE user_id <> ''"""
