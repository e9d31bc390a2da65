-- Per ideology facet: rows per code class.
SELECT 'ideology_political_regime' AS facet,
  count(*) FILTER (WHERE i1 = 0) AS n_left,
  count(*) FILTER (WHERE i1 = 1) AS n_center,
  count(*) FILTER (WHERE i1 = 2) AS n_right,
  count(*) FILTER (WHERE i1 IS NULL OR i1 = -1) AS n_unannotated,
  count(*) FILTER (WHERE i1 IS NOT NULL AND i1 NOT IN (-1, 0, 1, 2)) AS n_unknown
FROM annotations
UNION ALL
SELECT 'ideology_state_structure' AS facet,
  count(*) FILTER (WHERE i2 = 0) AS n_left,
  count(*) FILTER (WHERE i2 = 1) AS n_center,
  count(*) FILTER (WHERE i2 = 2) AS n_right,
  count(*) FILTER (WHERE i2 IS NULL OR i2 = -1) AS n_unannotated,
  count(*) FILTER (WHERE i2 IS NOT NULL AND i2 NOT IN (-1, 0, 1, 2)) AS n_unknown
FROM annotations
UNION ALL
SELECT 'ideology_economic_orientation' AS facet,
  count(*) FILTER (WHERE i3 = 0) AS n_left,
  count(*) FILTER (WHERE i3 = 1) AS n_center,
  count(*) FILTER (WHERE i3 = 2) AS n_right,
  count(*) FILTER (WHERE i3 IS NULL OR i3 = -1) AS n_unannotated,
  count(*) FILTER (WHERE i3 IS NOT NULL AND i3 NOT IN (-1, 0, 1, 2)) AS n_unknown
FROM annotations
UNION ALL
SELECT 'ideology_economic_equality' AS facet,
  count(*) FILTER (WHERE i4 = 0) AS n_left,
  count(*) FILTER (WHERE i4 = 1) AS n_center,
  count(*) FILTER (WHERE i4 = 2) AS n_right,
  count(*) FILTER (WHERE i4 IS NULL OR i4 = -1) AS n_unannotated,
  count(*) FILTER (WHERE i4 IS NOT NULL AND i4 NOT IN (-1, 0, 1, 2)) AS n_unknown
FROM annotations
UNION ALL
SELECT 'ideology_ethical_pursuit' AS facet,
  count(*) FILTER (WHERE i5 = 0) AS n_left,
  count(*) FILTER (WHERE i5 = 1) AS n_center,
  count(*) FILTER (WHERE i5 = 2) AS n_right,
  count(*) FILTER (WHERE i5 IS NULL OR i5 = -1) AS n_unannotated,
  count(*) FILTER (WHERE i5 IS NOT NULL AND i5 NOT IN (-1, 0, 1, 2)) AS n_unknown
FROM annotations
UNION ALL
SELECT 'ideology_church_state' AS facet,
  count(*) FILTER (WHERE i6 = 0) AS n_left,
  count(*) FILTER (WHERE i6 = 1) AS n_center,
  count(*) FILTER (WHERE i6 = 2) AS n_right,
  count(*) FILTER (WHERE i6 IS NULL OR i6 = -1) AS n_unannotated,
  count(*) FILTER (WHERE i6 IS NOT NULL AND i6 NOT IN (-1, 0, 1, 2)) AS n_unknown
FROM annotations
UNION ALL
SELECT 'ideology_cultural_value' AS facet,
  count(*) FILTER (WHERE i7 = 0) AS n_left,
  count(*) FILTER (WHERE i7 = 1) AS n_center,
  count(*) FILTER (WHERE i7 = 2) AS n_right,
  count(*) FILTER (WHERE i7 IS NULL OR i7 = -1) AS n_unannotated,
  count(*) FILTER (WHERE i7 IS NOT NULL AND i7 NOT IN (-1, 0, 1, 2)) AS n_unknown
FROM annotations
UNION ALL
SELECT 'ideology_diplomatic_strategy' AS facet,
  count(*) FILTER (WHERE i8 = 0) AS n_left,
  count(*) FILTER (WHERE i8 = 1) AS n_center,
  count(*) FILTER (WHERE i8 = 2) AS n_right,
  count(*) FILTER (WHERE i8 IS NULL OR i8 = -1) AS n_unannotated,
  count(*) FILTER (WHERE i8 IS NOT NULL AND i8 NOT IN (-1, 0, 1, 2)) AS n_unknown
FROM annotations
UNION ALL
SELECT 'ideology_military_force' AS facet,
  count(*) FILTER (WHERE i9 = 0) AS n_left,
  count(*) FILTER (WHERE i9 = 1) AS n_center,
  count(*) FILTER (WHERE i9 = 2) AS n_right,
  count(*) FILTER (WHERE i9 IS NULL OR i9 = -1) AS n_unannotated,
  count(*) FILTER (WHERE i9 IS NOT NULL AND i9 NOT IN (-1, 0, 1, 2)) AS n_unknown
FROM annotations
UNION ALL
SELECT 'ideology_social_development' AS facet,
  count(*) FILTER (WHERE i10 = 0) AS n_left,
  count(*) FILTER (WHERE i10 = 1) AS n_center,
  count(*) FILTER (WHERE i10 = 2) AS n_right,
  count(*) FILTER (WHERE i10 IS NULL OR i10 = -1) AS n_unannotated,
  count(*) FILTER (WHERE i10 IS NOT NULL AND i10 NOT IN (-1, 0, 1, 2)) AS n_unknown
FROM annotations
UNION ALL
SELECT 'ideology_justice_orientation' AS facet,
  count(*) FILTER (WHERE i11 = 0) AS n_left,
  count(*) FILTER (WHERE i11 = 1) AS n_center,
  count(*) FILTER (WHERE i11 = 2) AS n_right,
  count(*) FILTER (WHERE i11 IS NULL OR i11 = -1) AS n_unannotated,
  count(*) FILTER (WHERE i11 IS NOT NULL AND i11 NOT IN (-1, 0, 1, 2)) AS n_unknown
FROM annotations
UNION ALL
SELECT 'ideology_personal_right' AS facet,
  count(*) FILTER (WHERE i12 = 0) AS n_left,
  count(*) FILTER (WHERE i12 = 1) AS n_center,
  count(*) FILTER (WHERE i12 = 2) AS n_right,
  count(*) FILTER (WHERE i12 IS NULL OR i12 = -1) AS n_unannotated,
  count(*) FILTER (WHERE i12 IS NOT NULL AND i12 NOT IN (-1, 0, 1, 2)) AS n_unknown
FROM annotations
