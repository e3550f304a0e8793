WITH bodies AS (
    SELECT DISTINCT *,
           json_extract(try_cast(request_body AS JSON), '$.vector') AS vector,
           json_extract(try_cast(response_body AS JSON), '$.predictions[0]') AS prediction,
           CASE WHEN json_type(prediction) = 'OBJECT'
                THEN coalesce(json_extract(prediction, '$.score'),
                              json_extract(prediction, '$.*')[1])
                ELSE prediction END AS scores,
           regexp_extract_all(response_body, '[0-9]*\.?[0-9]+(?:[eE][+-]?[0-9]+)?') AS numbers
    FROM endpoint_capture
),
parsed AS (
    SELECT event_id, endpoint_name, inference_time,
           CASE WHEN starts_with(request_body, '{')
                THEN if(json_type(vector) = 'ARRAY', json_extract_string(vector, '$[*]'), NULL)
                WHEN request_body != '' THEN string_split(request_body, ',') END AS fields,
           CASE WHEN status_code IS DISTINCT FROM 200 THEN NULL
                WHEN NOT starts_with(response_body, '{')
                THEN if(len(numbers) >= 3, numbers[-3:], NULL)
                WHEN [kind IN ('DOUBLE', 'BIGINT', 'UBIGINT') FOR kind IN json_type(scores, '$[*]')]
                    = [true, true, true]
                THEN json_extract_string(scores, '$[*]') END::DOUBLE[] AS triple
    FROM bodies
)
SELECT event_id, endpoint_name, inference_time,
       [if(regexp_full_match(field, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'),
           try_cast(field AS DOUBLE), NULL) FOR field IN fields] AS features,
       triple[1] AS proba_low, triple[2] AS proba_medium, triple[3] AS proba_high,
       ['Low', 'Medium', 'High'][list_position(triple, list_max(triple))] AS predicted_risk
FROM parsed
