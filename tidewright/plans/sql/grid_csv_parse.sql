-- Parse every landed line into typed values, and quarantine the faulty ones with a reason.
SELECT
    file_id, line_no, verdict,
    if(verdict = 'good', resolution, NULL) AS resolution,
    if(verdict = 'good', obs_time, NULL) AS obs_time,
    if(verdict = 'good', lat, NULL) AS lat,
    if(verdict = 'good', lon, NULL) AS lon,
    if(verdict = 'good', u, NULL) AS u,
    if(verdict = 'good', v, NULL) AS v
FROM $judged_lines
