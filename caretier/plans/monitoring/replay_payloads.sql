-- uses: encode_features
SELECT person_id, (99999 + row_number() OVER (ORDER BY person_id))::VARCHAR AS event_id,
       array_to_string([printf('%.6g', number) FOR number IN features], ',') AS request_body,
       ['Low', 'Medium', 'High'][label_index + 1] AS true_risk
FROM encode_features
WHERE split = 'production'
ORDER BY person_id
LIMIT 1500
