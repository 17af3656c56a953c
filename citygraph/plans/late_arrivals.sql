SELECT * FROM (
    SELECT arrival, action, subject, predicate, object, lang, changed_at, max(changed_at) OVER (
        PARTITION BY subject ORDER BY arrival ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
    FROM statement_log)
WHERE newest_before - changed_at > INTERVAL 24 HOUR
