-- Physical lines: one per record plus newlines inside fields.
SELECT (count(*) + coalesce(sum(coalesce(length(noteAuthorParticipantId) - length(replace(noteAuthorParticipantId, chr(10), '')), 0) + coalesce(length(classification) - length(replace(classification, chr(10), '')), 0) + coalesce(length(believable) - length(replace(believable, chr(10), '')), 0) + coalesce(length(harmful) - length(replace(harmful, chr(10), '')), 0) + coalesce(length(validationDifficulty) - length(replace(validationDifficulty, chr(10), '')), 0) + coalesce(length(summary) - length(replace(summary, chr(10), '')), 0)), 0))::BIGINT AS lines FROM notes
