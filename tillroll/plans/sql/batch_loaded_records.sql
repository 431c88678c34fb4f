-- What the landing tables hold if only batch calls are served.
-- uses: landed_records as all_landed_records
SELECT * FROM all_landed_records WHERE mode = 'batch'
