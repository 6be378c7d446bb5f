SELECT source_column, category, count(*) AS n_stays,
       avg(los_hours) AS mean_hours, median(los_hours) AS median_hours
FROM $stay_categories
GROUP BY ALL
