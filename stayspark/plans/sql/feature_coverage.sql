WITH gaps AS (
    SELECT first_careunit, year(intime)::INT AS entry_year, COLUMNS(* EXCLUDE (
        icustay_id, subject_id, hadm_id, intime, outtime, first_careunit, los_hours
    )) IS NULL
    FROM $usable_stays
)
SELECT first_careunit, entry_year, feature_name,
       count(*) AS n_stays, count(*) FILTER (is_gap) AS n_missing
FROM gaps UNPIVOT (is_gap FOR feature_name IN (COLUMNS(* EXCLUDE (first_careunit, entry_year))))
GROUP BY ALL
