SELECT owner_id AS icustay_id, feature_name,
       count(*) AS n_readings,
       min(valuenum) AS min_value,
       max(valuenum) AS max_value,
       stddev_pop(valuenum) AS spread,
       if(max(micros) - min(micros) >= 3.6e9, regr_slope(valuenum, micros / 3.6e9), NULL)
           AS slope_per_hour
FROM $first_day_readings
WHERE source_table = 'chartevents' AND feature_name IS NOT NULL
GROUP BY owner_id, feature_name
