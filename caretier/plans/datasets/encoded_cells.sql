-- One row per training-table member and position of the model's input vector.
-- uses: numeric_inputs, training_table
WITH marked AS (
    SELECT person_id, split,
           ['age_band_' || age_band, 'gender_' || gender, 'state_' || state] AS marks
    FROM training_table
),
levels AS (
    SELECT list(DISTINCT mark ORDER BY mark) AS names
    FROM (SELECT unnest(marks) AS mark FROM marked WHERE split = 'train')
)
SELECT person_id, split, feature, feature_position, value::DOUBLE AS value
FROM (
    UNPIVOT (SELECT * EXCLUDE (age_band, gender, race, state, risk_class, label_rule_version)
             FROM training_table)
    ON COLUMNS(* EXCLUDE (person_id, split)) INTO NAME feature VALUE value
)
JOIN numeric_inputs USING (feature)
UNION ALL
SELECT person_id, split, feature, 17 + list_position((FROM levels), feature),
       list_contains(marks, feature)::DOUBLE
FROM (SELECT *, unnest((FROM levels)) AS feature FROM marked)
