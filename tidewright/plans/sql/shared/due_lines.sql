-- The good lines inside an outstanding chunk.
SELECT g.*, chunk_start
FROM $good_lines g
JOIN $fetch_plan p ON g.dataset = p.dataset AND obs_time BETWEEN chunk_start AND chunk_end
