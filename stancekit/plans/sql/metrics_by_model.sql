-- Accuracy and weighted scores per direct prompt.
WITH cur AS (
  SELECT post_id, prompt_id, reply_id, model, attempt, received_at, reply FROM (
    SELECT *, row_number() OVER (PARTITION BY post_id, prompt_id
                                 ORDER BY attempt DESC, received_at DESC NULLS LAST, reply_id DESC) AS rn
    FROM replies WHERE reply IS NOT NULL)
  WHERE rn = 1
),
judged AS (SELECT DISTINCT label_id, post_id, human_label FROM human_labels WHERE human_label IS NOT NULL),
pairs AS (SELECT c.prompt_id, j.human_label AS truth, c.reply AS prediction
          FROM judged j JOIN cur c ON c.post_id = j.post_id
          WHERE c.prompt_id IN (SELECT prompt_id FROM prompts WHERE kind = 'direct')),
per AS (
  SELECT prompt_id, label, sum(tp) AS tp, sum(support) AS support, sum(predicted) AS predicted FROM (
    SELECT prompt_id, truth AS label, CASE WHEN truth = prediction THEN 1 ELSE 0 END AS tp, 1 AS support, 0 AS predicted FROM pairs
    UNION ALL
    SELECT prompt_id, prediction, 0, 0, 1 FROM pairs)
  GROUP BY prompt_id, label
),
s AS (
  SELECT prompt_id, sum(support) AS n,
    sum(tp) / sum(support) AS accuracy,
    sum(support * CASE WHEN predicted = 0 THEN 0.0 ELSE tp / predicted END) / sum(support) AS weighted_precision,
    sum(support * CASE WHEN support = 0 THEN 0.0 ELSE tp / support END) / sum(support) AS weighted_recall,
    sum(support * CASE WHEN support + predicted = 0 THEN 0.0 ELSE 2 * tp / (support + predicted) END) / sum(support) AS weighted_f1
  FROM per GROUP BY prompt_id
)
SELECT p.prompt_id, p.model, coalesce(s.n, 0)::BIGINT AS n,
  coalesce(s.accuracy, 0.0)::DOUBLE AS accuracy, coalesce(s.weighted_precision, 0.0)::DOUBLE AS weighted_precision,
  coalesce(s.weighted_recall, 0.0)::DOUBLE AS weighted_recall, coalesce(s.weighted_f1, 0.0)::DOUBLE AS weighted_f1
FROM prompts p LEFT JOIN s USING (prompt_id) WHERE p.kind = 'direct'
