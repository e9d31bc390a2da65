-- Per reason flag and classification: notes setting the flag.
WITH dn AS (SELECT DISTINCT * FROM notes)
SELECT 'misleadingOther' AS flag, classification, count(*) FILTER (WHERE misleadingOther = 1) AS notes FROM dn GROUP BY classification
UNION ALL
SELECT 'misleadingFactualError' AS flag, classification, count(*) FILTER (WHERE misleadingFactualError = 1) AS notes FROM dn GROUP BY classification
UNION ALL
SELECT 'misleadingManipulatedMedia' AS flag, classification, count(*) FILTER (WHERE misleadingManipulatedMedia = 1) AS notes FROM dn GROUP BY classification
UNION ALL
SELECT 'misleadingOutdatedInformation' AS flag, classification, count(*) FILTER (WHERE misleadingOutdatedInformation = 1) AS notes FROM dn GROUP BY classification
UNION ALL
SELECT 'misleadingMissingImportantContext' AS flag, classification, count(*) FILTER (WHERE misleadingMissingImportantContext = 1) AS notes FROM dn GROUP BY classification
UNION ALL
SELECT 'misleadingUnverifiedClaimAsFact' AS flag, classification, count(*) FILTER (WHERE misleadingUnverifiedClaimAsFact = 1) AS notes FROM dn GROUP BY classification
UNION ALL
SELECT 'misleadingSatire' AS flag, classification, count(*) FILTER (WHERE misleadingSatire = 1) AS notes FROM dn GROUP BY classification
UNION ALL
SELECT 'notMisleadingOther' AS flag, classification, count(*) FILTER (WHERE notMisleadingOther = 1) AS notes FROM dn GROUP BY classification
UNION ALL
SELECT 'notMisleadingFactuallyCorrect' AS flag, classification, count(*) FILTER (WHERE notMisleadingFactuallyCorrect = 1) AS notes FROM dn GROUP BY classification
UNION ALL
SELECT 'notMisleadingOutdatedButNotWhenWritten' AS flag, classification, count(*) FILTER (WHERE notMisleadingOutdatedButNotWhenWritten = 1) AS notes FROM dn GROUP BY classification
UNION ALL
SELECT 'notMisleadingClearlySatire' AS flag, classification, count(*) FILTER (WHERE notMisleadingClearlySatire = 1) AS notes FROM dn GROUP BY classification
UNION ALL
SELECT 'notMisleadingPersonalOpinion' AS flag, classification, count(*) FILTER (WHERE notMisleadingPersonalOpinion = 1) AS notes FROM dn GROUP BY classification
