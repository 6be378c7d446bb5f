-- Every stay with its length in hours, worked out in integers so that halves are exact.
SELECT * EXCLUDE (seconds), sign(seconds) * ((abs(seconds) + 18) // 36) / 100 AS los_hours
FROM (SELECT *, date_sub('second', intime, outtime) AS seconds FROM icustays)
