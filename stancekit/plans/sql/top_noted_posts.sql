-- The 100 posts with the most notes.
WITH dn AS (SELECT DISTINCT * FROM notes),
per AS (SELECT tweetId, count(*) AS notes FROM dn GROUP BY tweetId)
SELECT tweetId, notes, row_number() OVER (ORDER BY notes DESC, tweetId)::INT AS rank
FROM per ORDER BY notes DESC, tweetId LIMIT 100
