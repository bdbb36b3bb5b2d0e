"""DuckDB SQL reference implementations of the evaluation queries, used in tests."""

from tuneloom.plans.inputs_sql import (
    EPOCHS_CTE,
    EVENTS_CTE,
    PAIRS_CTE,
    format_epoch_micros,
)

POPULARITY_BASELINE_METRICS = f"""
    WITH {PAIRS_CTE}, {EVENTS_CTE},
    played AS (SELECT user_id, place FROM pairs JOIN chart USING (track_id)),
    new_pairs AS (
        SELECT user_id, track_id FROM listen_events EXCEPT SELECT user_id, track_id FROM pairs
    ), ranks AS (
        SELECT place - (
            SELECT count(*) FROM played
            WHERE played.user_id = new_pairs.user_id AND played.place < chart.place
        ) AS rank
        FROM new_pairs JOIN chart USING (track_id)
    )
    SELECT k, count(rank) AS cases, avg((rank <= k)::INT) AS hit_rate,
           avg((rank <= k)::INT / log2(rank + 1)) AS ndcg
    FROM (VALUES (5), (10), (20)) cutoffs(k) LEFT JOIN ranks ON true GROUP BY k"""

MODEL_COVERAGE = f"""
    WITH {EVENTS_CTE}
    SELECT {format_epoch_micros("arrived", "%Y-%m-%d")} AS day, count(*) AS events,
           count(DISTINCT user_id) AS num_users, count(DISTINCT track_id) AS num_tracks,
           count(DISTINCT user_id) FILTER (user_idx IS NULL) AS unknown_users,
           count(DISTINCT track_id) FILTER (item_idx IS NULL) AS unknown_tracks,
           avg((user_idx IS NOT NULL AND item_idx IS NOT NULL)::INT) AS covered_share
    FROM listen_events LEFT JOIN model_users USING (user_id) LEFT JOIN model_tracks USING (track_id)
    GROUP BY day"""

METRICS_FROM_LOGS = f"""
    WITH {EPOCHS_CTE}, readings AS (
        SELECT log_id, unnest(['train:loss', 'train:hr10', 'train:ndcg10']) AS metric, run_name,
               try_cast(found.epoch AS INT) AS epoch, message,
               unnest(['Loss: ', 'HR@10: ', 'NDCG@10: ']) AS marker
        FROM log_lines
    )
    SELECT log_id, metric, run_name, epoch,
           try_cast(regexp_extract(message, marker || '([0-9.]+)', 1) AS DOUBLE) AS value
    FROM readings WHERE value IS NOT NULL"""

EXPORT_TRAINING_METRICS = f"""
    WITH {EPOCHS_CTE}
    SELECT run_name, epoch, loss::FLOAT AS loss, hr_10::FLOAT AS hr_10, ndcg_10::FLOAT AS ndcg_10,
           {format_epoch_micros("epoch_us(logged_at)", "%Y-%m-%dT%H:%M:%S")} AS "timestamp"
    FROM epochs"""
