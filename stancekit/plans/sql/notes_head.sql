-- The five notes with the smallest noteId.
SELECT * FROM notes ORDER BY noteId LIMIT 5
