-- Reasoned predictions against post leans, pivoted with prefixes.
WITH cur AS (
  SELECT post_id, prompt_id, reply_id, model, attempt, received_at, reply FROM (
    SELECT *, row_number() OVER (PARTITION BY post_id, prompt_id
                                 ORDER BY attempt DESC, received_at DESC NULLS LAST, reply_id DESC) AS rn
    FROM replies WHERE reply IS NOT NULL)
  WHERE rn = 1
), d AS (SELECT DISTINCT post_id, topic, tweet, i1, i2, i3, i4, i5, i6, i7, i8, i9, i10, i11, i12, r1, r2, r3, r4, r5, r1_1_1, r2_1_2, r3_2_1, r4_2_2, r5_3_1, r6_3_2, r7_3_3, r8_4_1, r9_4_2, r10_5_1, r11_5_2, r12_5_3 FROM annotations),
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
leans AS (SELECT post_id, topic, CASE WHEN n_facets = 0 THEN 'MIXED'
       WHEN n_left = n_facets THEN 'LEFT'
       WHEN n_center = n_facets THEN 'CENTER'
       WHEN n_right = n_facets THEN 'RIGHT'
       ELSE 'MIXED' END AS lean FROM coded),
posts AS (SELECT post_id, count(*) AS n_rows, count(topic) AS with_topic, min(topic) AS tmin, max(topic) AS tmax,
                 CASE WHEN min(lean) = max(lean) THEN min(lean) END AS partisan_lean
          FROM leans GROUP BY post_id),
pairs AS (SELECT p.partisan_lean AS lean, upper(regexp_replace(regexp_replace(CASE WHEN regexp_matches(coalesce(c.reply, ''), '(?is)<output>(.*?)</output>') THEN regexp_extract(coalesce(c.reply, ''), '(?is)<output>(.*?)</output>', 1) ELSE coalesce(c.reply, '') END, '^[\t\n\x0b\f\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ''), '[\t\n\x0b\f\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '')) AS prediction
          FROM posts p JOIN cur c ON c.post_id = p.post_id AND c.prompt_id = 1
          WHERE p.partisan_lean IS NOT NULL)
SELECT 'actually_' || lean AS actual_label,
  sum(CASE WHEN prediction = 'LEFT' THEN 1 END)::BIGINT AS predicted_LEFT,
  sum(CASE WHEN prediction = 'CENTER' THEN 1 END)::BIGINT AS predicted_CENTER,
  sum(CASE WHEN prediction = 'RIGHT' THEN 1 END)::BIGINT AS predicted_RIGHT,
  sum(CASE WHEN prediction = 'MIXED' THEN 1 END)::BIGINT AS predicted_MIXED,
  sum(CASE WHEN prediction = 'NONE' THEN 1 END)::BIGINT AS predicted_NONE
FROM pairs GROUP BY lean
