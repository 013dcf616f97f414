-- Every usable area request with every stored row in its tier, window and box.
SELECT request_id, o.*
FROM $usable_areas
JOIN $shown_observations o
    ON resolution = tier
    AND obs_time BETWEEN instant - INTERVAL 30 MINUTE AND instant + INTERVAL 30 MINUTE
    AND lat::DOUBLE BETWEEN south AND north
    AND lon::DOUBLE BETWEEN west AND east
