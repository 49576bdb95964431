WITH
-- include: session_rows
o(outcome) AS (VALUES ('accepted'), ('missing_field'), ('bad_cell'), ('bad_imsi'), ('duration_cap')),
k AS (SELECT coalesce(reason, 'accepted') AS outcome, count(*) AS n_messages,
             sum(CASE WHEN reason IS NULL THEN len(nr_cells) ELSE 0 END) AS n_rows FROM c GROUP BY 1)
SELECT o.outcome, CAST(coalesce(k.n_messages, 0) AS BIGINT) AS n_messages, CAST(coalesce(k.n_rows, 0) AS BIGINT) AS n_rows
FROM o LEFT JOIN k ON o.outcome = k.outcome
