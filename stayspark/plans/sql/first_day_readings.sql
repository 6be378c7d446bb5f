SELECT * FROM $readings WHERE valuenum IS NOT NULL AND micros BETWEEN 0 AND 86400000000
