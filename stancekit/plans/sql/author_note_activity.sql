-- Per author: notes, first and last activity, active days, misleading share.
WITH dn AS (SELECT DISTINCT * FROM notes)
SELECT noteAuthorParticipantId, count(*) AS notes,
  epoch_ms(min(createdAtMillis)) AS first_at, epoch_ms(max(createdAtMillis)) AS last_at,
  count(DISTINCT epoch_ms(createdAtMillis)::DATE) AS active_days,
  (count(*) FILTER (WHERE classification = 'MISINFORMED_OR_POTENTIALLY_MISLEADING'))::DOUBLE / count(*) AS share_misleading
FROM dn GROUP BY noteAuthorParticipantId
