SELECT s.* REPLACE (r.athlete_id AS athlete_id),
    NOT EXISTS (
        SELECT 1 FROM stage_splits later
        WHERE later.activity_id = s.activity_id AND later.split_unit = s.split_unit
            AND later.split_number > s.split_number
    ) AND s.distance_m < if(split_unit = 'km', 950, 1528.8768) AS is_partial_split
FROM stage_splits s JOIN valid_runs r USING (activity_id)
