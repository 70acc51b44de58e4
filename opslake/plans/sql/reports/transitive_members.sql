-- A breadth-first search that adds each pair when it first reaches it.
-- uses: group_members
WITH RECURSIVE reached(group_dn, member_dn, depth, is_group) USING KEY (group_dn, member_dn) AS (
    SELECT group_dn, member_dn, 1, is_group FROM group_members
    UNION ALL
    SELECT DISTINCT r.group_dn, m.member_dn, r.depth + 1, m.is_group
    FROM reached r JOIN group_members m ON m.group_dn = r.member_dn
    ANTI JOIN recurring.reached known
        ON known.group_dn = r.group_dn AND known.member_dn = m.member_dn
)
SELECT * FROM reached
