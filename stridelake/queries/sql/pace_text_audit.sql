SELECT athlete_id, split_unit,
    count(*) AS splits,
    count(*) - count(sheet_pace) AS unreadable_paces,
    count(gap) AS compared,
    count(*) FILTER (round(gap - 0.02 * pace_s_per_unit, 9) > 0) AS disagreeing,
    max(gap) AS max_gap_s
FROM (SELECT *, abs(sheet_pace - pace_s_per_unit) AS gap FROM readable_splits)
GROUP BY ALL
