-- needs: admin_ancestry
-- Groups by mutual ancestry; a group's level is the length of its longest way up.
WITH edges AS (
    SELECT DISTINCT entity_id AS child, ancestor_id AS parent FROM admin_ancestry WHERE depth = 1 AND entity_id <> ancestor_id
),
ends AS (SELECT child AS entity_id FROM edges UNION SELECT parent FROM edges),
mates AS (
    SELECT entity_id, entity_id AS mate FROM ends
    UNION
    SELECT a.entity_id, a.ancestor_id FROM admin_ancestry a
    JOIN admin_ancestry b ON b.entity_id = a.ancestor_id AND b.ancestor_id = a.entity_id
),
grouped AS (SELECT entity_id, min(mate) AS group_id, count(*) AS group_size FROM mates GROUP BY entity_id),
steps AS (
    SELECT DISTINCT c.group_id AS child, p.group_id AS parent
    FROM edges e JOIN grouped c ON c.entity_id = e.child JOIN grouped p ON p.entity_id = e.parent
    WHERE c.group_id <> p.group_id
),
levels AS (
    WITH RECURSIVE up(id, n) AS (
        SELECT DISTINCT group_id, 0 FROM grouped
        UNION
        SELECT s.child, u.n + 1 FROM up u JOIN steps s ON s.parent = u.id
    )
    SELECT id, max(n) AS level FROM up GROUP BY id
)
SELECT g.entity_id, g.group_id, g.group_size, CAST(l.level AS INTEGER) AS level
FROM grouped g JOIN levels l ON l.id = g.group_id
