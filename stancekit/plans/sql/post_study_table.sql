-- All that is known about each post that any table names.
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
lean AS (SELECT post_id, CASE WHEN min(lean) = max(lean) THEN min(lean) END AS partisan_lean FROM leans GROUP BY post_id),
texts AS (
  SELECT post_id, list_sort(list(DISTINCT topic) FILTER (topic IS NOT NULL)) AS topics, list_sort(list(DISTINCT tweet) FILTER (tweet IS NOT NULL)) AS tweets
  FROM annotations GROUP BY post_id
),
latest AS (
  SELECT post_id, upper(regexp_replace(regexp_replace(human_label, '^[\t\n\x0b\f\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ''), '[\t\n\x0b\f\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '')) AS label FROM (
    SELECT *, row_number() OVER (PARTITION BY post_id, annotator ORDER BY labelled_at DESC, label_id DESC) AS rn FROM human_labels) WHERE rn = 1
),
judged AS (
  SELECT post_id, count(*) FILTER (label = 'LEFT') AS judged_left, count(*) FILTER (label = 'NEUTRAL') AS judged_neutral, count(*) FILTER (label = 'RIGHT') AS judged_right
  FROM latest GROUP BY post_id
),
current AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY post_id, prompt_id ORDER BY attempt DESC, received_at DESC NULLS LAST, reply_id DESC) AS rn
    FROM replies WHERE reply IS NOT NULL) WHERE rn = 1
),
answers AS (
  SELECT post_id, max(upper(regexp_replace(regexp_replace(CASE WHEN regexp_matches(reply, '(?is)<output>(.*?)</output>') THEN regexp_extract(reply, '(?is)<output>(.*?)</output>', 1) ELSE reply END, '^[\t\n\x0b\f\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ''), '[\t\n\x0b\f\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', ''))) FILTER (prompt_id = 1) AS answer_1, max(reply) FILTER (prompt_id = 2) AS answer_2, max(reply) FILTER (prompt_id = 3) AS answer_3
  FROM current GROUP BY post_id
),
noted AS (
  SELECT tweetId AS post_id, count(DISTINCT noteId) AS notes, count(DISTINCT noteId) FILTER (classification = 'MISINFORMED_OR_POTENTIALLY_MISLEADING') AS misleading_notes
  FROM notes GROUP BY tweetId
),
posts AS (SELECT post_id FROM annotations UNION SELECT post_id FROM human_labels UNION SELECT post_id FROM replies UNION SELECT tweetId FROM notes)
SELECT post_id, coalesce(topics, []) AS topics, coalesce(tweets, []) AS tweets, partisan_lean,
  coalesce(judged_left, 0) AS judged_left, coalesce(judged_neutral, 0) AS judged_neutral, coalesce(judged_right, 0) AS judged_right,
  answer_1, answer_2, answer_3, coalesce(notes, 0) AS notes, coalesce(misleading_notes, 0) AS misleading_notes
FROM posts LEFT JOIN texts USING (post_id) LEFT JOIN lean USING (post_id) LEFT JOIN judged USING (post_id) LEFT JOIN answers USING (post_id) LEFT JOIN noted USING (post_id)
