SELECT atc_code, count(*) AS rows FROM drug_administrations WHERE atc_code IS NOT NULL
GROUP BY atc_code ORDER BY rows DESC, atc_code ASC LIMIT 10
