-- uses: capture_ingest
SELECT event_id, endpoint_name, inference_time, predicted_risk,
       ground_truth_data.data AS true_risk, labeled_at
FROM capture_ingest JOIN ground_truth USING (event_id)
WHERE predicted_risk IS NOT NULL AND true_risk IN ('Low', 'Medium', 'High')
QUALIFY row_number() OVER (
    PARTITION BY event_id
    ORDER BY labeled_at DESC, list_position(['High', 'Medium', 'Low'], true_risk)
) = 1
