SELECT pseudo_id, CAST(max(CASE WHEN contains(lower(description), 'diabetes') THEN 1 ELSE 0 END) AS INTEGER) AS diabetes
FROM diagnosis_history WHERE pseudo_id IS NOT NULL GROUP BY pseudo_id
