-- One row per note.
SELECT DISTINCT * FROM notes
