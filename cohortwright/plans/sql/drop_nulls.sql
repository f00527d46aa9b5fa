SELECT pseudo_id, contact_id, systolic, diastolic FROM bp_readings
WHERE systolic IS NOT NULL AND NOT isnan(systolic) AND diastolic IS NOT NULL AND NOT isnan(diastolic)
