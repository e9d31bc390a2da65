-- Per prompt: calls, failures, retries, repeated deliveries, posts answered.
SELECT prompt_id, max(model) AS model,
  count(DISTINCT reply_id) AS calls,
  count(DISTINCT reply_id) FILTER (WHERE reply IS NULL) AS failed,
  count(DISTINCT reply_id) FILTER (WHERE attempt > 1) AS retries,
  count(*) - count(DISTINCT reply_id) AS duplicate_rows,
  count(DISTINCT post_id) FILTER (WHERE reply IS NOT NULL) AS posts_answered
FROM replies GROUP BY prompt_id
