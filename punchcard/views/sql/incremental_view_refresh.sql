WITH refreshes (refresh) AS (VALUES (0), (1), (2), (3)), changes AS (
    SELECT *, try_cast(payload AS JSON) AS body,
           CASE table_name WHEN 'loyalty_members' THEN member_id
                           WHEN 'member_transactions' THEN transaction_id END AS id,
           CASE WHEN received_at < '2026-04-16 00:00:00+00' THEN 1
                WHEN received_at < '2026-04-17 00:00:00+00' THEN 2 ELSE 3 END AS load
    FROM mirror_changes
    WHERE id IS NOT NULL
      AND (op = 'delete' OR op IN ('insert', 'update') AND json_type(body) = 'OBJECT')
), winners AS (
    FROM changes JOIN refreshes ON load <= refresh
    QUALIFY row_number() OVER (PARTITION BY refresh, table_name, id ORDER BY change_seq DESC) = 1
), members AS (
    SELECT m.refresh, m.member_id, tier FROM (FROM loyalty_members, refreshes) m
    ANTI JOIN winners w
        ON w.refresh = m.refresh AND table_name = 'loyalty_members' AND id = m.member_id
    UNION ALL
    SELECT refresh, id, if(json_type(body, 'tier') = 'VARCHAR', body ->> 'tier', NULL)
    FROM winners WHERE table_name = 'loyalty_members' AND op <> 'delete'
), sales AS (
    SELECT t.refresh, t.transaction_id, t.member_id, t.store_id, transaction_date,
           if(transaction_type = 'purchase', total, NULL)::DECIMAL(18, 2) AS paid
    FROM (FROM member_transactions, refreshes) t
    ANTI JOIN winners w
        ON w.refresh = t.refresh AND table_name = 'member_transactions' AND id = t.transaction_id
    UNION ALL
    SELECT refresh, id, member_id, store_id, try_cast(body ->> 'transaction_date' AS DATE),
           if((body ->> 'transaction_type') = 'purchase',
              try_cast(body ->> 'total' AS DECIMAL(18, 2)), NULL)
    FROM winners WHERE table_name = 'member_transactions' AND op <> 'delete'
), rebuilt AS (
    SELECT refresh, view_name, row_id,
           {segment: segment, total_transactions: count(transaction_id),
            revenue: coalesce(sum(paid), 0)::DOUBLE,
            first_date: min(transaction_date), last_date: max(transaction_date),
            unique_members: if(view_name = 'v_member_summary', NULL, count(DISTINCT member_id))}
               AS figures
    FROM (
        SELECT 'v_member_summary' AS view_name, member_id AS row_id, tier AS segment, *
        FROM members LEFT JOIN sales USING (refresh, member_id)
        UNION ALL BY NAME
        SELECT 'v_store_performance' AS view_name, store_id AS row_id, region AS segment, *
        FROM (FROM stores, refreshes) LEFT JOIN sales USING (refresh, store_id)
    )
    GROUP BY refresh, view_name, row_id, segment
), stamped AS (
    SELECT own.*, max(if(own.figures IS DISTINCT FROM earlier.figures, own.refresh, 0))
                      OVER (PARTITION BY own.view_name, own.row_id) AS last_refresh
    FROM rebuilt own LEFT JOIN rebuilt earlier
        ON (earlier.view_name, earlier.row_id, earlier.refresh + 1)
         = (own.view_name, own.row_id, own.refresh)
)
SELECT view_name, row_id, figures.*, last_refresh FROM stamped WHERE refresh = 3
