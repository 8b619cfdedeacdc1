WITH served AS (
    SELECT csr_id, department, date_trunc('month', activity_date)::DATE AS month, activity_type
    FROM csr_activities JOIN csr USING (csr_id) SEMI JOIN loyalty_members USING (member_id)
), mix AS (
    SELECT CASE grouping(department, month, activity_type)
               WHEN 7 THEN 'all' WHEN 6 THEN 'type' WHEN 3 THEN 'department'
               WHEN 2 THEN 'department_type' WHEN 5 THEN 'month' WHEN 4 THEN 'month_type'
           END AS level,
           department, month, activity_type,
           count(*) AS activity_count,
           count(DISTINCT csr_id) AS representatives
    FROM served
    GROUP BY GROUPING SETS ((), (department), (month)), ROLLUP (activity_type)
    HAVING count(*) > 0
)
SELECT *,
       100 * activity_count / CASE level
           WHEN 'department_type' THEN sum(activity_count) OVER (PARTITION BY level, department)
           WHEN 'month_type' THEN sum(activity_count) OVER (PARTITION BY level, month)
           ELSE (SELECT count(*) FROM served)
       END AS share_pct
FROM mix
