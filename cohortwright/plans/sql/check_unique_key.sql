SELECT pseudo_id, count(*) AS rows FROM patients GROUP BY pseudo_id HAVING count(*) > 1
