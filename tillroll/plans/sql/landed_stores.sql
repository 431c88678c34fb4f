-- uses: landed_records
SELECT
    record['store_id'] AS store_id, record['store_name'] AS store_name, record['region'] AS region,
    record['manager_id'] AS manager_id, record['manager_name'] AS manager_name
FROM landed_records
WHERE target_table = 'stores'
