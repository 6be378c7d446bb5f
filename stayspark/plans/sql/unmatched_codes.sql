WITH looked_up AS (
    SELECT *, (
        SELECT count(*) FROM d_icd_diagnoses AS listed WHERE listed.icd9_code = used.icd9_code
    ) AS dictionary_rows
    FROM diagnoses_icd AS used
)
SELECT icd9_code, dictionary_rows, count(*) AS n_entries, count(DISTINCT hadm_id) AS n_admissions
FROM looked_up
WHERE dictionary_rows <> 1
GROUP BY ALL
