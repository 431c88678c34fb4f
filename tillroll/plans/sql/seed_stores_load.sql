-- uses: seeded_store_records as landed_records, landed_stores
SELECT * FROM landed_stores
