-- Ancestors by simple paths over located-in edges (self-links dropped); the least depth per pair.
-- A path stops before it would revisit an entity, so a cycle ends with the entity reaching itself.
WITH RECURSIVE edges AS (
    SELECT DISTINCT regexp_extract(subject, '[^/]*$') AS child, regexp_extract(object, '[^/]*$') AS parent
    FROM kg_statements
    WHERE predicate = 'P131' AND regexp_extract(subject, '[^/]*$') <> regexp_extract(object, '[^/]*$')
),
walk(entity_id, ancestor_id, depth, path) AS (
    SELECT child, parent, 1, [child] FROM edges
    UNION ALL
    SELECT w.entity_id, e.parent, w.depth + 1, list_append(w.path, w.ancestor_id)
    FROM walk w JOIN edges e ON e.child = w.ancestor_id
    WHERE NOT list_contains(w.path, w.ancestor_id)
)
SELECT entity_id, ancestor_id, CAST(min(depth) AS INTEGER) AS depth FROM walk GROUP BY entity_id, ancestor_id
