-- uses: parse_score_lines
SELECT run_name, person_id, proba_high, predicted_risk,
       row_number() OVER (PARTITION BY run_name ORDER BY proba_high DESC, person_id) - 1
           AS priority_rank
FROM parse_score_lines
