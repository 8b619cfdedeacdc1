SELECT if(grouping(department) = 1, 'all', 'department') AS level, department,
       count(activity_id) AS interactions,
       count(*) FILTER (strftime(activity_date, '%Y-%m') = '2026-04') AS interactions_this_month,
       count(DISTINCT csr.csr_id) FILTER (is_active) AS active_agents,
       if(active_agents = 0, 0, interactions / active_agents) AS activities_per_agent
FROM csr FULL JOIN csr_activities ON csr.csr_id = csr_activities.csr_id
GROUP BY ROLLUP (department)
