WITH counts AS (
    SELECT 'patients' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM patients
    UNION ALL BY NAME
    SELECT 'admissions' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM admissions
    UNION ALL BY NAME
    SELECT 'icustays' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM icustays
    UNION ALL BY NAME
    SELECT 'd_icd_diagnoses' AS table_name, count(*) AS n_rows, count(COLUMNS(*))
    FROM d_icd_diagnoses
    UNION ALL BY NAME
    SELECT 'diagnoses_icd' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM diagnoses_icd
    UNION ALL BY NAME
    SELECT 'labevents' AS table_name, count(*) AS n_rows, count(COLUMNS(*))
    FROM (SELECT * REPLACE (if(isnan(valuenum), NULL, valuenum) AS valuenum) FROM labevents)
    UNION ALL BY NAME
    SELECT 'chartevents' AS table_name, count(*) AS n_rows, count(COLUMNS(*))
    FROM (SELECT * REPLACE (if(isnan(valuenum), NULL, valuenum) AS valuenum) FROM chartevents)
)
SELECT table_name, column_name, n_rows, n_rows - n_present AS n_missing
FROM counts UNPIVOT (n_present FOR column_name IN (COLUMNS(* EXCLUDE (table_name, n_rows))))
