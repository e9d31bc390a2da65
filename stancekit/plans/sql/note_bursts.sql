-- Runs of at least two notes on one post, each less than six hours after the one before.
WITH n AS (SELECT DISTINCT noteId, tweetId, createdAtMillis, noteAuthorParticipantId, classification FROM notes),
gaps AS (SELECT *, createdAtMillis - lag(createdAtMillis) OVER (PARTITION BY tweetId ORDER BY createdAtMillis, noteId) AS gap FROM n),
runs AS (SELECT *, count(*) FILTER (gap IS NULL OR gap >= 21600000) OVER (PARTITION BY tweetId ORDER BY createdAtMillis, noteId) AS run FROM gaps)
SELECT tweetId, make_timestamp(min(createdAtMillis) * 1000) AS first_at, make_timestamp(max(createdAtMillis) * 1000) AS last_at, count(*) AS notes,
  count(DISTINCT noteAuthorParticipantId) AS authors, count(*) FILTER (classification = 'MISINFORMED_OR_POTENTIALLY_MISLEADING') AS misleading_notes
FROM runs GROUP BY tweetId, run HAVING count(*) > 1
