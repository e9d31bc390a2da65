-- Well-formed records of the shards: every notes row.
SELECT * FROM notes
