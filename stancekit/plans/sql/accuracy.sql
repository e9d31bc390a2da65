-- Pairs and the share predicted exactly right.
WITH cur AS (
  SELECT post_id, prompt_id, reply_id, model, attempt, received_at, reply FROM (
    SELECT *, row_number() OVER (PARTITION BY post_id, prompt_id
                                 ORDER BY attempt DESC, received_at DESC NULLS LAST, reply_id DESC) AS rn
    FROM replies WHERE reply IS NOT NULL)
  WHERE rn = 1
),
judged AS (SELECT DISTINCT label_id, post_id, human_label FROM human_labels WHERE human_label IS NOT NULL),
pairs AS (SELECT j.label_id, j.human_label AS truth, c.reply AS prediction
          FROM judged j JOIN cur c ON c.post_id = j.post_id AND c.prompt_id = 2),
per AS (
  SELECT label, sum(tp)::BIGINT AS tp, sum(support)::BIGINT AS support, sum(predicted)::BIGINT AS predicted FROM (
    SELECT truth AS label, CASE WHEN truth = prediction THEN 1 ELSE 0 END AS tp, 1 AS support, 0 AS predicted FROM pairs
    UNION ALL
    SELECT prediction, 0, 0, 1 FROM pairs)
  GROUP BY label
),
tot AS (SELECT sum(support) AS n FROM per)
SELECT count(*) AS n, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) FILTER (WHERE truth = prediction))::DOUBLE / count(*) END AS accuracy FROM pairs
