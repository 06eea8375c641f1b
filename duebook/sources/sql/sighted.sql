-- The last read of each task on each run date.
SELECT * FROM landed QUALIFY row_number() OVER (PARTITION BY run_date, id ORDER BY read_no DESC) = 1
