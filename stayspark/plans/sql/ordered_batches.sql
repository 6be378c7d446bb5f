SELECT icustay_id, place // 64 AS batch_no, (place % 64)::INT AS slot_no,
       (count(*) OVER (PARTITION BY place // 64))::INT AS batch_rows
FROM (SELECT *, row_number() OVER (ORDER BY icustay_id) - 1 AS place FROM $usable_saved_rows)
