-- Per author and month: notes, running total, months since the first month.
WITH dn AS (SELECT DISTINCT * FROM notes),
m AS (SELECT noteAuthorParticipantId, date_trunc('month', epoch_ms(createdAtMillis)) AS mon, count(*) AS notes
      FROM dn GROUP BY 1, 2)
SELECT noteAuthorParticipantId, strftime(mon, '%Y-%m') AS month, notes,
  sum(notes) OVER (PARTITION BY noteAuthorParticipantId ORDER BY mon ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS cumulative_notes,
  datediff('month', min(mon) OVER (PARTITION BY noteAuthorParticipantId), mon)::INT AS months_since_first
FROM m
