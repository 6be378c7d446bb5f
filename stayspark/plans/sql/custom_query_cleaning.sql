WITH per_admission AS (
    SELECT hadm_id, admission_type, insurance, count(*) AS n_stays,
           sum(date_sub('second', intime, outtime)) / 3600 AS los_hours
    FROM admissions JOIN icustays USING (hadm_id)
    WHERE outtime > intime
    GROUP BY ALL
), kept AS (
    SELECT *, (
        SELECT max(valuenum) FROM labevents
        WHERE labevents.hadm_id = per_admission.hadm_id AND itemid = 50912 AND NOT isnan(valuenum)
    ) AS peak
    FROM per_admission
    WHERE los_hours > 0 AND los_hours <= 720
)
SELECT hadm_id, los_hours, n_stays::DOUBLE AS n_stays,
       coalesce(peak, median(peak) OVER ()) AS max_creatinine,
       coalesce(admission_type, 'Unknown') AS admission_type,
       coalesce(insurance, 'Unknown') AS insurance
FROM kept
