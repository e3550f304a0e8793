-- uses: line_numbers
SELECT run_name, person_id, line_id, numbers[-3]::DOUBLE AS proba_low,
       numbers[-2]::DOUBLE AS proba_medium, numbers[-1]::DOUBLE AS proba_high,
       CASE WHEN proba_low >= greatest(proba_medium, proba_high) THEN 'Low'
            WHEN proba_medium >= proba_high THEN 'Medium' ELSE 'High' END AS predicted_risk,
       greatest(proba_low, proba_medium, proba_high) AS confidence
FROM line_numbers
WHERE person_id IS NOT NULL AND len(numbers) >= 3
QUALIFY line_id = max(line_id) OVER (PARTITION BY run_name, person_id)
