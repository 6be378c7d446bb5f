SELECT bin_no, lower_edge, upper_edge, count(icustay_id) AS n_rows
FROM $label_bins LEFT JOIN $binned_saved_rows USING (bin_no)
GROUP BY ALL
