-- uses: features_by_scope, stratified_split
SELECT person_id, age, age_band, gender, race, state, observation_months, inpatient_visits,
       outpatient_visits, total_visits, distinct_care_sites, diabetes, chf, copd, stroke, cancer,
       renal_disease, drug_exposures, distinct_drugs, drug_eras, distinct_conditions,
       distinct_procedures, risk_class, split,
       'outcome_score_v1: score = total_visits + 3*inpatient_visits + drug_eras over 2009-2010; '
           || 'rank-based terciles (tie-safe) -> Low/Medium/High' AS label_rule_version
FROM features_by_scope JOIN stratified_split USING (person_id)
WHERE scope = 'history'
