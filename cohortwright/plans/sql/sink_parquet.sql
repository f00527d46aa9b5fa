SELECT pseudo_id, description, recorded_at FROM diagnosis_history
