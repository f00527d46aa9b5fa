SELECT pseudo_id, CASE WHEN atc_code IS NULL OR atc_code = 'NA' THEN 'missing' ELSE atc_code END AS atc_code,
       administered_at, CASE WHEN isnan(dose_mg) THEN NULL ELSE dose_mg END AS dose_mg
FROM drug_administrations
