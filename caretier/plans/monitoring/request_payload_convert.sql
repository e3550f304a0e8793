WITH requests AS (
    SELECT DISTINCT event_id, json_extract(try_cast(request_body AS JSON), '$.vector') AS vector
    FROM endpoint_capture
    WHERE starts_with(request_body, '{')
)
SELECT event_id,
       if(json_type(vector) = 'ARRAY', json_array_length(vector)::INT, NULL) AS field_count,
       CASE WHEN field_count = 0 THEN ''
            WHEN field_count = len([kind FOR kind IN json_type(vector, '$[*]')
                                    IF kind IN ('DOUBLE', 'BIGINT', 'UBIGINT')])
            THEN array_to_string([printf('%.6g', try_cast(number AS DOUBLE))
                                  FOR number IN json_extract_string(vector, '$[*]')], ',')
       END AS csv_body
FROM requests
