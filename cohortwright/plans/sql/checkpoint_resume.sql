SELECT pseudo_id,
       CAST(max(CASE WHEN coalesce(smoker, 'missing') = 'Ja' THEN 1
                     WHEN coalesce(smoker, 'missing') IN ('Nee', 'N.b.', 'missing') THEN 0 END) AS INTEGER) AS smoker
FROM smoking_answers WHERE pseudo_id IS NOT NULL GROUP BY pseudo_id
