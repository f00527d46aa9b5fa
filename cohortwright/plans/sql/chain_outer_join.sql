SELECT pseudo_id,
       CAST(max(CASE WHEN atc_code IN ({ace_codes}) THEN 1 ELSE 0 END) AS INTEGER) AS ace,
       CAST(max(CASE WHEN atc_code IN ({beta_codes}) THEN 1 ELSE 0 END) AS INTEGER) AS beta
FROM drug_administrations WHERE pseudo_id IS NOT NULL GROUP BY pseudo_id
