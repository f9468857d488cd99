SELECT athlete_id, day_type, early.valid_from AS a_from, late.valid_from AS b_from
FROM goal_history early JOIN goal_history late USING (athlete_id, day_type)
WHERE late.valid_from BETWEEN early.valid_from + 1 AND ifnull(early.valid_to - 1, late.valid_from)
