-- uses: live_outcomes
WITH classes AS (
    SELECT endpoint_name, risk_class, count(*) FILTER (truly) AS support,
           count(*) FILTER (truly AND predicted_risk = 'Low') AS predicted_low,
           count(*) FILTER (truly AND predicted_risk = 'Medium') AS predicted_medium,
           count(*) FILTER (truly AND predicted_risk = 'High') AS predicted_high,
           coalesce(avg(truly::INT) FILTER (chosen), 0) AS class_precision,
           coalesce(avg(chosen::INT) FILTER (truly), 0) AS class_recall,
           coalesce(2 * class_precision * class_recall / nullif(class_precision + class_recall, 0),
                    0) AS class_f1
    FROM live_outcomes
    GROUP BY endpoint_name, risk_class
)
SELECT *, avg(class_f1) OVER (PARTITION BY endpoint_name) AS macro_f1 FROM classes
