SELECT * FROM site_extract WHERE los_hours > 0 AND los_hours <= 720 AND NOT isnan(los_hours)
