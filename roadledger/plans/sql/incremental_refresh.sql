WITH merged AS {merge_revisions},
before AS {curate_accidents},
after AS (WITH road_occurrences AS (SELECT * FROM merged) SELECT * FROM {curate_accidents})
SELECT 'removed' AS change_kind, * FROM (SELECT * FROM before EXCEPT SELECT * FROM after)
UNION ALL
SELECT 'added', * FROM (SELECT * FROM after EXCEPT SELECT * FROM before)
