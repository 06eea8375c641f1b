SELECT run_date, project_key AS project_id,
    count(*) FILTER (age <= 7) AS days_1_7, count(*) FILTER (age BETWEEN 8 AND 30) AS days_8_30,
    count(*) FILTER (age BETWEEN 31 AND 90) AS days_31_90, count(*) FILTER (age > 90) AS days_over_90,
    count(age) AS overdue_count, avg(age) AS mean_age, max(age)::INTEGER AS max_age
FROM (SELECT *, CASE WHEN overdue THEN run_date - due_date END AS age FROM landed)
GROUP BY run_date, project_key
