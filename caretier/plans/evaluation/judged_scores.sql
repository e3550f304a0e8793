-- The parsed scores of training-table members, with their true class, split and audit columns.
-- uses: parse_score_lines, training_table
SELECT parse_score_lines.*, risk_class AS true_risk, split, gender, race, age_band
FROM parse_score_lines JOIN training_table USING (person_id)
