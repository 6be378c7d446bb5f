-- Laboratory and bedside readings together: NaN as null, the feature that each one feeds, and the
-- microseconds since its owner's anchor.
WITH concepts(source_table, feature_name, items) AS (
    VALUES ('labevents', 'avg_glucose', [50983]),
           ('labevents', 'avg_lactate', [50868]),
           ('labevents', 'avg_creatinine', [50912]),
           ('chartevents', 'avg_heart_rate', [211, 220045]),
           ('chartevents', 'avg_sbp', [51, 442, 455, 6701, 220179, 220050]),
           ('chartevents', 'avg_dbp', [456, 443, 220180, 220051]),
           ('chartevents', 'avg_temp', [223761, 678])
), items AS (
    SELECT source_table, feature_name, unnest(items) AS itemid FROM concepts
), anchors AS (
    SELECT 'labevents' AS source_table, hadm_id AS owner_id, admittime AS anchor FROM admissions
    UNION ALL
    SELECT 'chartevents', icustay_id, intime FROM icustays
), taken AS (
    SELECT 'labevents' AS source_table, hadm_id AS owner_id,
           itemid, charttime, storetime, valuenum, valueuom
    FROM labevents
    UNION ALL
    SELECT 'chartevents', icustay_id, itemid, charttime, storetime, valuenum, valueuom
    FROM chartevents
)
SELECT taken.* REPLACE (if(isnan(valuenum), NULL, valuenum) AS valuenum), feature_name,
       anchors.owner_id IS NOT NULL AS owner_known,
       epoch_us(charttime) - epoch_us(anchor) AS micros
FROM taken
LEFT JOIN anchors USING (source_table, owner_id)
LEFT JOIN items USING (source_table, itemid)
