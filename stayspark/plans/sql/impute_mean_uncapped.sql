WITH kept AS (
    SELECT * REPLACE (
        if(isnan(weight_kg), NULL, weight_kg::DOUBLE) AS weight_kg,
        if(isnan(urine_litres), NULL, urine_litres) AS urine_litres,
        if(isnan(peak_lactate), NULL, peak_lactate) AS peak_lactate
    )
    FROM site_extract
    WHERE los_hours > 0 AND NOT isnan(los_hours)
)
SELECT * REPLACE (
    coalesce(age, avg(age) OVER ()) AS age,
    coalesce(care_unit, 'Unknown') AS care_unit,
    coalesce(acuity, avg(acuity) OVER ()) AS acuity,
    coalesce(weight_kg, avg(weight_kg) OVER ()) AS weight_kg,
    coalesce(referral, 'Unknown') AS referral,
    coalesce(urine_litres, avg(urine_litres) OVER ()) AS urine_litres,
    coalesce(peak_lactate, avg(peak_lactate) OVER ()) AS peak_lactate,
    coalesce(prior_stays, avg(prior_stays) OVER ()) AS prior_stays,
    coalesce(hospital, 'Unknown') AS hospital
)
FROM kept
