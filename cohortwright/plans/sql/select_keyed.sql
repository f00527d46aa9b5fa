SELECT pseudo_id, contact_id, CASE WHEN isnan(systolic) THEN NULL ELSE systolic END AS systolic FROM bp_readings
