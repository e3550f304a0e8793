-- uses: correlation_matrix
SELECT feature_a, feature_b, abs(correlation) AS abs_correlation,
       row_number() OVER (ORDER BY round(abs_correlation, 9) DESC, feature_a, feature_b)::INT
           AS pair_rank
FROM correlation_matrix
WHERE feature_a < feature_b AND abs(correlation) < 0.999
QUALIFY pair_rank <= 12
