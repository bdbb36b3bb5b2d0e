"""DuckDB SQL reference implementations of the analytics queries, used in tests."""

from tuneloom.plans.inputs_sql import (
    EPOCHS_CTE,
    PAIRS_CTE,
    format_epoch_micros,
    parse_epoch_micros,
    micros_to_seconds,
)

ANALYTICS_TABLES_SETUP = f"""
    WITH {PAIRS_CTE}, {EPOCHS_CTE}
    SELECT 'user_events' AS table_name, 'json' AS file_format,
           'user_id,ts,artist_id,artist,track_id,track' AS column_names, count(*) AS row_count,
           count(DISTINCT user_id) AS first_column_values
    FROM listens
    UNION ALL
    SELECT 'training_data', 'tsv', 'user_id,item_id,rating,timestamp', count(*),
           count(DISTINCT user_id)
    FROM pairs
    UNION ALL
    SELECT 'training_metrics', 'json', 'epoch,loss,hr_10,ndcg_10,timestamp', count(*),
           count(DISTINCT epoch)
    FROM epochs
    UNION ALL
    SELECT 'predictions', 'json', 'user_id,track,rank,score,prediction_date',
           count(*) * (SELECT least(count(*), 5) FROM model_tracks), count(*)
    FROM model_users"""

RATINGS_TEXT_TABLE = f"""
    WITH {PAIRS_CTE}
    SELECT user_id, track_id AS item_id,
           (ln(1 + count(*)) / ln(1 + max(count(*)) OVER ()))::FLOAT AS rating,
           max({micros_to_seconds(parse_epoch_micros("ts"))}) AS "timestamp"
    FROM valid GROUP BY user_id, track_id"""

MONTHLY_TOP_ARTISTS = f"""
    WITH totals AS (
        SELECT {format_epoch_micros(parse_epoch_micros("ts"), "%Y-%m")} AS month, artist_id,
               min(nullif(artist_name, '')) AS artist, count(*) AS plays,
               count(DISTINCT nullif(user_id, '')) AS listeners
        FROM listens WHERE artist_id <> '' GROUP BY ALL
    )
    SELECT month,
           (row_number() OVER (PARTITION BY month ORDER BY plays DESC, artist_id))::INT AS rank,
           artist_id, artist, plays, listeners
    FROM totals WHERE month IS NOT NULL QUALIFY rank <= 10"""
