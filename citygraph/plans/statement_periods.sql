-- A period starts where an add follows no edit or a withdrawal, and ends at the next withdrawal.
WITH last AS (
    SELECT subject, predicate, object, lang, changed_at, arg_max(action, arrival) AS action
    FROM statement_log WHERE action IN ('add', 'withdraw') GROUP BY ALL
),
placed AS (
    SELECT *, lag(action) OVER w AS before,
        min(CASE WHEN action = 'withdraw' THEN changed_at END) OVER (w ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS valid_to
    FROM last WINDOW w AS (PARTITION BY subject, predicate, object, lang ORDER BY changed_at)
)
SELECT subject, predicate, object, lang, changed_at AS valid_from, valid_to
FROM placed WHERE action = 'add' AND before IS DISTINCT FROM 'add'
