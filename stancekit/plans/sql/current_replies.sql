-- One current reply per post and prompt.
WITH cur AS (
  SELECT post_id, prompt_id, reply_id, model, attempt, received_at, reply FROM (
    SELECT *, row_number() OVER (PARTITION BY post_id, prompt_id
                                 ORDER BY attempt DESC, received_at DESC NULLS LAST, reply_id DESC) AS rn
    FROM replies WHERE reply IS NOT NULL)
  WHERE rn = 1
)
SELECT * FROM cur
