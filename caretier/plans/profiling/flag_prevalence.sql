-- uses: member_features
SELECT flag, coalesce(flagged, 0)::BIGINT AS members, flagged / persons AS prevalence
FROM (
    SELECT unnest(['diabetes', 'chf', 'copd', 'stroke', 'cancer', 'renal_disease', 'any_chronic'])
               AS flag,
           unnest([sum(diabetes), sum(chf), sum(copd), sum(stroke), sum(cancer), sum(renal_disease),
                   sum(greatest(diabetes, chf, copd, stroke, cancer, renal_disease))]) AS flagged,
           count(*) AS persons
    FROM member_features
)
