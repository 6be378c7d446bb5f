SELECT icustay_id, min(bin_no) AS bin_no
FROM $usable_saved_rows JOIN $label_bins ON los_hours <= upper_edge
GROUP BY ALL
