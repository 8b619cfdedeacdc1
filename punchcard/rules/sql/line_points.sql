SELECT item_id, transaction_id, sku,
       CASE WHEN is_skip_sku THEN 'skip' WHEN is_bonus_eligible THEN 'bonus' ELSE 'standard' END
           AS treatment,
       if(line_total > 0, floor(line_total), 0)::BIGINT
           * CASE treatment WHEN 'skip' THEN 0 WHEN 'bonus' THEN 2 ELSE 1 END AS points
FROM transaction_items LEFT JOIN sku_reference USING (sku)
WHERE NOT is_return
