WITH RECURSIVE walks (member_name, group_name, hops) USING KEY (member_name, group_name) AS (
    SELECT member_name, group_name, 1 FROM group_members
    UNION ALL
    SELECT DISTINCT w.member_name, g.group_name, w.hops + 1
    FROM walks w JOIN group_members g ON g.member_name = w.group_name
    ANTI JOIN recurring.walks known ON known.member_name = w.member_name AND known.group_name = g.group_name
)
SELECT *, member_name IN (SELECT group_name FROM group_members) AS is_group
FROM walks
WHERE member_name <> group_name
