SELECT first_careunit,
       CASE WHEN outtime IS NULL THEN 'open'
            WHEN intime IS NULL THEN 'no_start'
            WHEN los_hours <= 0 THEN 'not_positive'
            WHEN los_hours > 720 THEN 'over_cap'
            ELSE 'kept' END AS outcome,
       count(*) AS n_stays, count(DISTINCT subject_id) AS n_patients
FROM $measured_stays
GROUP BY ALL
