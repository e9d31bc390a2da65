-- Authors who met on at least two posts (notes less than a day apart), grouped through all links.
WITH RECURSIVE n AS (SELECT DISTINCT noteId, tweetId, createdAtMillis AS at, noteAuthorParticipantId AS author FROM notes),
links AS (
  SELECT x.author AS a, y.author AS b FROM n x JOIN n y ON x.tweetId = y.tweetId AND x.author <> y.author AND abs(x.at - y.at) < 86400000
  GROUP BY ALL HAVING count(DISTINCT x.tweetId) > 1),
reached AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a),
grouped AS (SELECT a, min(b) AS group_id, count(*) AS group_size FROM reached GROUP BY a)
SELECT a AS noteAuthorParticipantId, group_id, group_size, (SELECT count(*) FROM links WHERE links.a = grouped.a) AS partners FROM grouped
