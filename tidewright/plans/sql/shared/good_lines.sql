-- The landed lines that stand for an observation.
WITH judged AS MATERIALIZED $judged_lines
SELECT * EXCLUDE (verdict)
FROM judged
WHERE verdict = 'good'
