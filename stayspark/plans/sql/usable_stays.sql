SELECT * FROM $described_stays WHERE los_hours > 0 AND los_hours <= 720
