-- Two report rows scoring the direct prompt's reply and the collapsed post lean against human judgements.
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
leans AS (SELECT post_id, topic, CASE WHEN n_facets = 0 THEN 'MIXED'
       WHEN n_left = n_facets THEN 'LEFT'
       WHEN n_center = n_facets THEN 'CENTER'
       WHEN n_right = n_facets THEN 'RIGHT'
       ELSE 'MIXED' END AS lean FROM coded),
posts AS (SELECT post_id, count(*) AS n_rows, count(topic) AS with_topic, min(topic) AS tmin, max(topic) AS tmax,
                 CASE WHEN min(lean) = max(lean) THEN min(lean) END AS partisan_lean
          FROM leans GROUP BY post_id),
cur AS (
  SELECT post_id, prompt_id, reply FROM (
    SELECT *, row_number() OVER (PARTITION BY post_id, prompt_id
                                 ORDER BY attempt DESC, received_at DESC NULLS LAST, reply_id DESC) AS rn
    FROM replies WHERE reply IS NOT NULL)
  WHERE rn = 1
),
judged AS (SELECT DISTINCT label_id, post_id, human_label FROM human_labels WHERE human_label IS NOT NULL),
labelled AS (
  SELECT j.human_label AS truth, c.reply AS llm_label,
         CASE WHEN p.partisan_lean IN ('CENTER', 'MIXED') THEN 'NEUTRAL' ELSE p.partisan_lean END AS lean
  FROM judged j JOIN cur c ON c.post_id = j.post_id AND c.prompt_id = 2
  JOIN posts p ON p.post_id = j.post_id
  WHERE p.partisan_lean IS NOT NULL
),
long AS (
  SELECT 'LLM Label' AS labeller, truth, llm_label AS prediction FROM labelled
  UNION ALL
  SELECT 'Partisan Lean', truth, lean FROM labelled
),
per AS (
  SELECT labeller, label, sum(tp) AS tp, sum(support) AS support, sum(predicted) AS predicted FROM (
    SELECT labeller, truth AS label, CASE WHEN truth = prediction THEN 1 ELSE 0 END AS tp, 1 AS support, 0 AS predicted FROM long
    UNION ALL
    SELECT labeller, prediction, 0, 0, 1 FROM long)
  GROUP BY labeller, label
),
s AS (
  SELECT labeller,
    sum(tp) / sum(support) AS accuracy,
    sum(support * CASE WHEN predicted = 0 THEN 0.0 ELSE tp / predicted END) / sum(support) AS weighted_precision,
    sum(support * CASE WHEN support = 0 THEN 0.0 ELSE tp / support END) / sum(support) AS weighted_recall,
    sum(support * CASE WHEN support + predicted = 0 THEN 0.0 ELSE 2 * tp / (support + predicted) END) / sum(support) AS weighted_f1,
    string_agg(label || ': ' || printf('%.2f', 100.0 * CASE WHEN support = 0 THEN 0.0 ELSE tp / support END) || '%', ', ' ORDER BY label) AS summary
  FROM per GROUP BY labeller
)
SELECT labeller AS "Model",
  printf('%.2f', 100.0 * accuracy) || '%' AS "Accuracy",
  printf('%.2f', 100.0 * weighted_precision) || '%' AS "Precision",
  printf('%.2f', 100.0 * weighted_recall) || '%' AS "Recall",
  printf('%.2f', 100.0 * weighted_f1) || '%' AS "F1-Score",
  summary AS "Per-Label Accuracy"
FROM s
