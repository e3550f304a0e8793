-- uses: encode_features, training_table
SELECT person_id, risk_class,
       row_number() OVER (PARTITION BY risk_class ORDER BY person_id)::INT AS roster_position,
       age, total_visits, drug_eras, observation_months, diabetes, chf, copd, stroke, cancer,
       renal_disease, features
FROM training_table JOIN encode_features USING (person_id)
QUALIFY roster_position <= 4
