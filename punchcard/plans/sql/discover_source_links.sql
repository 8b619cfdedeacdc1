WITH unpivoted (table_name, column_name, cell) AS (
    SELECT 'customer', * FROM (UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM customer) ON *)
    UNION ALL SELECT 'orders', * FROM (UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM orders) ON *)
    UNION ALL SELECT 'lineitem', * FROM (UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM lineitem) ON *)
    UNION ALL SELECT 'supplier', * FROM (UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM supplier) ON *)
    UNION ALL SELECT 'part', * FROM (UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM part) ON *)
    UNION ALL SELECT 'nation', * FROM (UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM nation) ON *)
    UNION ALL SELECT 'region', * FROM (UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM region) ON *)
), cells AS (
    SELECT table_name, column_name, cell[1] = 'VARCHAR' AS is_text, cell[2] AS value
    FROM unpivoted WHERE cell[1] IN ('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT', 'VARCHAR')
), profiles AS (
    SELECT table_name, column_name, count(value) AS filled_rows,
           count(DISTINCT value) AS distinct_values, distinct_values = count(*) AS is_key
    FROM cells GROUP BY table_name, column_name
), key_values AS (
    SELECT table_name AS parent_table, column_name AS parent_column, is_text, value,
           distinct_values AS key_size
    FROM cells JOIN profiles USING (table_name, column_name) WHERE is_key
), links AS (
    SELECT table_name, column_name, filled_rows, distinct_values, parent_table, parent_column,
           filled_rows - count(*) AS orphan_rows, orphan_rows / filled_rows AS orphan_share,
           count(DISTINCT value) / max(key_size) AS coverage
    FROM cells JOIN key_values USING (is_text, value) JOIN profiles USING (table_name, column_name)
    WHERE table_name <> parent_table
    GROUP BY 1, 2, 3, 4, 5, 6 HAVING 10 * orphan_rows <= filled_rows
)
SELECT 'link' AS finding, *,
       (row_number() OVER (PARTITION BY table_name, column_name
                           ORDER BY coverage DESC, orphan_rows, parent_table, parent_column))::INT
           AS link_rank
FROM links
UNION ALL BY NAME
SELECT 'key' AS finding, * EXCLUDE (is_key) FROM profiles WHERE is_key
