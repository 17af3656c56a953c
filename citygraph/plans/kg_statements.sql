-- The statements that hold after all edits of the log, under the name that the other statements read them by.
SELECT subject, predicate, object, lang FROM (
    SELECT subject, predicate, object, lang, arg_max(action, (changed_at, arrival)) AS action
    FROM statement_log WHERE action IN ('add', 'withdraw') GROUP BY ALL
) WHERE action = 'add'
