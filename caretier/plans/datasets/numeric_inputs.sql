-- The numeric model inputs and their positions in the vector.
SELECT unnest(names) AS feature, generate_subscripts(names, 1) AS feature_position
FROM (
    SELECT ['age', 'observation_months', 'inpatient_visits', 'outpatient_visits', 'total_visits',
            'distinct_care_sites', 'diabetes', 'chf', 'copd', 'stroke', 'cancer', 'renal_disease',
            'drug_exposures', 'distinct_drugs', 'drug_eras', 'distinct_conditions',
            'distinct_procedures'] AS names
)
