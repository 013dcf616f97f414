-- Each logged dataset's latest time.
SELECT dataset, max(last_time) AS mark
FROM ingest_log
GROUP BY dataset
