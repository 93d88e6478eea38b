-- Rows, nulls and distinct values per column of the source tables.
WITH counted AS (
    SELECT 'visits' AS table_name, * FROM (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS '\0' FROM visits
    ) UNPIVOT (counts FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'area_map' AS table_name, * FROM (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS '\0' FROM area_map
    ) UNPIVOT (counts FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'leader_phones' AS table_name, * FROM (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS '\0' FROM leader_phones
    ) UNPIVOT (counts FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'holidays' AS table_name, * FROM (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS '\0' FROM holidays
    ) UNPIVOT (counts FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'customer_groups' AS table_name, * FROM (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS '\0' FROM customer_groups
    ) UNPIVOT (counts FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'customers' AS table_name, * FROM (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS '\0' FROM customers
    ) UNPIVOT (counts FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'chains' AS table_name, * FROM (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS '\0' FROM chains
    ) UNPIVOT (counts FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name,
    counts[1] AS row_count, counts[1] - counts[2] AS null_count, counts[3] AS distinct_count
FROM counted
