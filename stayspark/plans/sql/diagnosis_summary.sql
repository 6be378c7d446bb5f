SELECT hadm_id,
       count(DISTINCT icd9_code) AS num_diagnoses,
       count(*) FILTER (number BETWEEN 25000 AND 25099) AS has_diabetes,
       count(*) FILTER (number BETWEEN 41000 AND 41499) AS has_cardiac
FROM $code_pairs
GROUP BY ALL
