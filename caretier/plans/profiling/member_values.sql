-- One row per person and numeric feature.
-- uses: member_features
UNPIVOT (SELECT * EXCLUDE (age_band, gender, race, ethnicity, state) FROM member_features)
ON COLUMNS(* EXCLUDE (person_id)) INTO NAME feature VALUE value
