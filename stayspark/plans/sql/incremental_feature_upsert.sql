WITH late AS (
    SELECT * FROM $first_day_readings WHERE storetime >= '2204-01-01' AND feature_name IS NOT NULL
)
SELECT * EXCLUDE (intime, outtime, first_careunit),
       CASE WHEN outtime >= '2204-01-01' THEN 'inserted'
            WHEN hadm_id IN (SELECT owner_id FROM late WHERE source_table = 'labevents')
              OR icustay_id IN (SELECT owner_id FROM late WHERE source_table = 'chartevents')
            THEN 'updated'
            ELSE 'unchanged' END AS merge_action
FROM $described_stays
WHERE outtime IS NOT NULL
