-- After the whole stream: distinct notes per UTC hour of creation.
SELECT date_trunc('hour', epoch_ms(createdAtMillis)) AS hour, count(DISTINCT noteId) AS notes
FROM notes GROUP BY 1
