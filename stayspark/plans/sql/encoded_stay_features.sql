WITH numbered AS (
    SELECT *, 11 + dense_rank() OVER (ORDER BY list_position(
        ['ethnicity', 'admission_type', 'insurance', 'marital_status'], source_column
    ), category) AS number
    FROM $stay_categories
)
SELECT icustay_id, source_column, source_column || '_' || category AS feature_name,
       number::INT AS feature_no, (1 + max(number) OVER ())::INT AS n_features
FROM numbered
