-- One row per captured event and numeric input; the value is null if the vector is unusable.
-- uses: capture_ingest, numeric_inputs
SELECT endpoint_name, to_timestamp(floor(epoch(inference_time) / 3600) * 3600) AS hour_start,
       feature, if(len(features) = 76, features[feature_position], NULL) AS value
FROM (SELECT *, unnest(generate_series(1, 17)) AS feature_position FROM capture_ingest)
JOIN numeric_inputs USING (feature_position)
