"""The queries over stored weights restated in DuckDB SQL, for tests to compare with."""

EXPORT_EMBEDDINGS = """
    SELECT 'user' AS side, user_idx AS idx, user_id AS entity_id, gmf || mlp AS embedding
    FROM model_users
    UNION ALL SELECT 'track', item_idx, track_id, gmf || mlp FROM model_tracks"""

SAVE_AND_LOAD_MODEL = """
    WITH tensors AS (
        SELECT 'user_gmf' AS tensor, user_idx AS row_idx, user_id AS entity_id, gmf AS weights,
               NULL::FLOAT AS bias
        FROM model_users
        UNION ALL SELECT 'user_mlp', user_idx, user_id, mlp, NULL FROM model_users
        UNION ALL SELECT 'track_gmf', item_idx, track_id, gmf, NULL FROM model_tracks
        UNION ALL SELECT 'track_mlp', item_idx, track_id, mlp, NULL FROM model_tracks
        UNION ALL
        SELECT 'layer_' || layer_no, generate_subscripts(weight, 1) - 1, NULL, unnest(weight),
               unnest(bias)
        FROM model_layers
    )
    SELECT *, (SELECT min(model_version) FROM model_layers) AS model_version FROM tensors"""
