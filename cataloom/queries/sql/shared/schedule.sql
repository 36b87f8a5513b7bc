-- Each load with the latest full load up to it, or null if there has been none.
SELECT load_id, max(load_id) FILTER (mode = 'full') OVER (ORDER BY load_id) AS last_full
FROM load_runs
