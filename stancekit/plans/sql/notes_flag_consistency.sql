-- Notes whose reason flags contradict their classification.
WITH dn AS (SELECT DISTINCT * FROM notes)
SELECT noteId, classification, 'opposite_flags' AS issue FROM dn
WHERE (classification = 'MISINFORMED_OR_POTENTIALLY_MISLEADING' AND (notMisleadingOther = 1 OR notMisleadingFactuallyCorrect = 1 OR notMisleadingOutdatedButNotWhenWritten = 1 OR notMisleadingClearlySatire = 1 OR notMisleadingPersonalOpinion = 1)) OR (classification = 'NOT_MISLEADING' AND (misleadingOther = 1 OR misleadingFactualError = 1 OR misleadingManipulatedMedia = 1 OR misleadingOutdatedInformation = 1 OR misleadingMissingImportantContext = 1 OR misleadingUnverifiedClaimAsFact = 1 OR misleadingSatire = 1))
UNION ALL
SELECT noteId, classification, 'no_reason' FROM dn
WHERE (classification = 'MISINFORMED_OR_POTENTIALLY_MISLEADING' AND NOT (misleadingOther = 1 OR misleadingFactualError = 1 OR misleadingManipulatedMedia = 1 OR misleadingOutdatedInformation = 1 OR misleadingMissingImportantContext = 1 OR misleadingUnverifiedClaimAsFact = 1 OR misleadingSatire = 1)) OR (classification = 'NOT_MISLEADING' AND NOT (notMisleadingOther = 1 OR notMisleadingFactuallyCorrect = 1 OR notMisleadingOutdatedButNotWhenWritten = 1 OR notMisleadingClearlySatire = 1 OR notMisleadingPersonalOpinion = 1))
UNION ALL
SELECT noteId, classification, 'unknown_classification' FROM dn
WHERE classification IS NULL OR classification NOT IN ('MISINFORMED_OR_POTENTIALLY_MISLEADING', 'NOT_MISLEADING')
