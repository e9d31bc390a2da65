-- Distinct notes per UTC month and classification.
SELECT strftime(epoch_ms(createdAtMillis), '%Y-%m') AS month, classification, count(DISTINCT noteId) AS notes
FROM notes GROUP BY 1, 2
