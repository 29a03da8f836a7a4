CASE WHEN health_score > 50 THEN 'Critical' WHEN health_score > 20 THEN 'Warning' ELSE 'Normal' END
