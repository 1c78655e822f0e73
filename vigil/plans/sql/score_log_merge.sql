-- Current score per scored line and model: latest scored_at, then largest log_id.
SELECT recording_id, line_no, model, model_version, CASE WHEN isnan(score) THEN NULL ELSE score END AS score,
       scored_at, log_id
FROM (
    SELECT *, row_number() OVER (PARTITION BY recording_id, line_no, model ORDER BY scored_at DESC, log_id DESC) AS r
    FROM score_log
) WHERE r = 1
