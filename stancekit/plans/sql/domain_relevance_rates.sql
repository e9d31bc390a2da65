-- Per policy domain: related, unrelated, missing and the related share.
SELECT 'politics' AS domain,
  count(*) FILTER (WHERE r1 = 1) AS n_related,
  count(*) FILTER (WHERE r1 = 0) AS n_unrelated,
  count(*) FILTER (WHERE r1 IS NULL OR r1 NOT IN (0, 1)) AS n_missing,
  CASE WHEN count(*) FILTER (WHERE r1 IN (0, 1)) = 0 THEN NULL
       ELSE (count(*) FILTER (WHERE r1 = 1))::DOUBLE / count(*) FILTER (WHERE r1 IN (0, 1)) END AS share_related
FROM annotations
UNION ALL
SELECT 'economy' AS domain,
  count(*) FILTER (WHERE r2 = 1) AS n_related,
  count(*) FILTER (WHERE r2 = 0) AS n_unrelated,
  count(*) FILTER (WHERE r2 IS NULL OR r2 NOT IN (0, 1)) AS n_missing,
  CASE WHEN count(*) FILTER (WHERE r2 IN (0, 1)) = 0 THEN NULL
       ELSE (count(*) FILTER (WHERE r2 = 1))::DOUBLE / count(*) FILTER (WHERE r2 IN (0, 1)) END AS share_related
FROM annotations
UNION ALL
SELECT 'culture' AS domain,
  count(*) FILTER (WHERE r3 = 1) AS n_related,
  count(*) FILTER (WHERE r3 = 0) AS n_unrelated,
  count(*) FILTER (WHERE r3 IS NULL OR r3 NOT IN (0, 1)) AS n_missing,
  CASE WHEN count(*) FILTER (WHERE r3 IN (0, 1)) = 0 THEN NULL
       ELSE (count(*) FILTER (WHERE r3 = 1))::DOUBLE / count(*) FILTER (WHERE r3 IN (0, 1)) END AS share_related
FROM annotations
UNION ALL
SELECT 'diplomacy' AS domain,
  count(*) FILTER (WHERE r4 = 1) AS n_related,
  count(*) FILTER (WHERE r4 = 0) AS n_unrelated,
  count(*) FILTER (WHERE r4 IS NULL OR r4 NOT IN (0, 1)) AS n_missing,
  CASE WHEN count(*) FILTER (WHERE r4 IN (0, 1)) = 0 THEN NULL
       ELSE (count(*) FILTER (WHERE r4 = 1))::DOUBLE / count(*) FILTER (WHERE r4 IN (0, 1)) END AS share_related
FROM annotations
UNION ALL
SELECT 'society' AS domain,
  count(*) FILTER (WHERE r5 = 1) AS n_related,
  count(*) FILTER (WHERE r5 = 0) AS n_unrelated,
  count(*) FILTER (WHERE r5 IS NULL OR r5 NOT IN (0, 1)) AS n_missing,
  CASE WHEN count(*) FILTER (WHERE r5 IN (0, 1)) = 0 THEN NULL
       ELSE (count(*) FILTER (WHERE r5 = 1))::DOUBLE / count(*) FILTER (WHERE r5 IN (0, 1)) END AS share_related
FROM annotations
