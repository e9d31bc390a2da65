-- Month by month, notes of each author that call left-leaning and right-leaning posts misleading, and their balance so far.
WITH d AS (SELECT DISTINCT post_id, topic, tweet, i1, i2, i3, i4, i5, i6, i7, i8, i9, i10, i11, i12, r1, r2, r3, r4, r5, r1_1_1, r2_1_2, r3_2_1, r4_2_2, r5_3_1, r6_3_2, r7_3_3, r8_4_1, r9_4_2, r10_5_1, r11_5_2, r12_5_3 FROM annotations),
coded AS (
  SELECT *,
    ((CASE WHEN i1 IS NOT NULL AND i1 <> -1 THEN 1 ELSE 0 END)
      + (CASE WHEN i2 IS NOT NULL AND i2 <> -1 THEN 1 ELSE 0 END)
      + (CASE WHEN i3 IS NOT NULL AND i3 <> -1 THEN 1 ELSE 0 END)
      + (CASE WHEN i4 IS NOT NULL AND i4 <> -1 THEN 1 ELSE 0 END)
      + (CASE WHEN i5 IS NOT NULL AND i5 <> -1 THEN 1 ELSE 0 END)
      + (CASE WHEN i6 IS NOT NULL AND i6 <> -1 THEN 1 ELSE 0 END)
      + (CASE WHEN i7 IS NOT NULL AND i7 <> -1 THEN 1 ELSE 0 END)
      + (CASE WHEN i8 IS NOT NULL AND i8 <> -1 THEN 1 ELSE 0 END)
      + (CASE WHEN i9 IS NOT NULL AND i9 <> -1 THEN 1 ELSE 0 END)
      + (CASE WHEN i10 IS NOT NULL AND i10 <> -1 THEN 1 ELSE 0 END)
      + (CASE WHEN i11 IS NOT NULL AND i11 <> -1 THEN 1 ELSE 0 END)
      + (CASE WHEN i12 IS NOT NULL AND i12 <> -1 THEN 1 ELSE 0 END)) AS n_facets,
    ((CASE WHEN i1 = 0 THEN 1 ELSE 0 END)
      + (CASE WHEN i2 = 0 THEN 1 ELSE 0 END)
      + (CASE WHEN i3 = 0 THEN 1 ELSE 0 END)
      + (CASE WHEN i4 = 0 THEN 1 ELSE 0 END)
      + (CASE WHEN i5 = 0 THEN 1 ELSE 0 END)
      + (CASE WHEN i6 = 0 THEN 1 ELSE 0 END)
      + (CASE WHEN i7 = 0 THEN 1 ELSE 0 END)
      + (CASE WHEN i8 = 0 THEN 1 ELSE 0 END)
      + (CASE WHEN i9 = 0 THEN 1 ELSE 0 END)
      + (CASE WHEN i10 = 0 THEN 1 ELSE 0 END)
      + (CASE WHEN i11 = 0 THEN 1 ELSE 0 END)
      + (CASE WHEN i12 = 0 THEN 1 ELSE 0 END)) AS n_left,
    ((CASE WHEN i1 = 1 THEN 1 ELSE 0 END)
      + (CASE WHEN i2 = 1 THEN 1 ELSE 0 END)
      + (CASE WHEN i3 = 1 THEN 1 ELSE 0 END)
      + (CASE WHEN i4 = 1 THEN 1 ELSE 0 END)
      + (CASE WHEN i5 = 1 THEN 1 ELSE 0 END)
      + (CASE WHEN i6 = 1 THEN 1 ELSE 0 END)
      + (CASE WHEN i7 = 1 THEN 1 ELSE 0 END)
      + (CASE WHEN i8 = 1 THEN 1 ELSE 0 END)
      + (CASE WHEN i9 = 1 THEN 1 ELSE 0 END)
      + (CASE WHEN i10 = 1 THEN 1 ELSE 0 END)
      + (CASE WHEN i11 = 1 THEN 1 ELSE 0 END)
      + (CASE WHEN i12 = 1 THEN 1 ELSE 0 END)) AS n_center,
    ((CASE WHEN i1 = 2 THEN 1 ELSE 0 END)
      + (CASE WHEN i2 = 2 THEN 1 ELSE 0 END)
      + (CASE WHEN i3 = 2 THEN 1 ELSE 0 END)
      + (CASE WHEN i4 = 2 THEN 1 ELSE 0 END)
      + (CASE WHEN i5 = 2 THEN 1 ELSE 0 END)
      + (CASE WHEN i6 = 2 THEN 1 ELSE 0 END)
      + (CASE WHEN i7 = 2 THEN 1 ELSE 0 END)
      + (CASE WHEN i8 = 2 THEN 1 ELSE 0 END)
      + (CASE WHEN i9 = 2 THEN 1 ELSE 0 END)
      + (CASE WHEN i10 = 2 THEN 1 ELSE 0 END)
      + (CASE WHEN i11 = 2 THEN 1 ELSE 0 END)
      + (CASE WHEN i12 = 2 THEN 1 ELSE 0 END)) AS n_right
  FROM d
),
leans AS (SELECT post_id, CASE WHEN n_facets = 0 THEN 'MIXED'
       WHEN n_left = n_facets THEN 'LEFT'
       WHEN n_center = n_facets THEN 'CENTER'
       WHEN n_right = n_facets THEN 'RIGHT'
       ELSE 'MIXED' END AS lean FROM coded),
sided AS (SELECT post_id, min(lean) AS partisan_lean FROM leans GROUP BY post_id HAVING min(lean) = max(lean) AND min(lean) IN ('LEFT', 'RIGHT')),
used AS (
  SELECT DISTINCT noteId, noteAuthorParticipantId, strftime(make_timestamp(createdAtMillis * 1000), '%Y-%m') AS month, partisan_lean
  FROM notes JOIN sided ON tweetId = post_id WHERE classification = 'MISINFORMED_OR_POTENTIALLY_MISLEADING'
),
monthly AS (
  SELECT noteAuthorParticipantId, month, count(*) FILTER (partisan_lean = 'LEFT') AS left_notes, count(*) FILTER (partisan_lean = 'RIGHT') AS right_notes
  FROM used GROUP BY ALL
),
totals AS (
  SELECT *, CAST(sum(left_notes) OVER w AS BIGINT) AS left_total, CAST(sum(right_notes) OVER w AS BIGINT) AS right_total
  FROM monthly WINDOW w AS (PARTITION BY noteAuthorParticipantId ORDER BY month)
)
SELECT *, (right_total - left_total) / (right_total + left_total) AS balance FROM totals
