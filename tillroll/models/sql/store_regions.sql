-- The one region of each listed store.
-- uses: stg_stores
SELECT store_id, min(region) AS region FROM stg_stores GROUP BY store_id
