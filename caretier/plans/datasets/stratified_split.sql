-- uses: risk_labels
WITH shuffled AS (
    SELECT person_id, risk_class,
           row_number() OVER (PARTITION BY risk_class ORDER BY md5('42:' || person_id), person_id)
               AS place,
           round_even(4 * count(*) OVER (PARTITION BY risk_class) / 10, 0) AS train_size,
           round_even(count(*) OVER (PARTITION BY risk_class) / 10, 0) AS tenth
    FROM risk_labels
)
SELECT person_id, risk_class,
       CASE WHEN place <= train_size THEN 'train'
            WHEN place <= train_size + tenth THEN 'validation'
            WHEN place <= train_size + 2 * tenth THEN 'test'
            ELSE 'production' END AS split
FROM shuffled
