-- Per prompt: current answers inside the prompt's vocabulary.
WITH cur AS (
  SELECT post_id, prompt_id, reply_id, model, attempt, received_at, reply FROM (
    SELECT *, row_number() OVER (PARTITION BY post_id, prompt_id
                                 ORDER BY attempt DESC, received_at DESC NULLS LAST, reply_id DESC) AS rn
    FROM replies WHERE reply IS NOT NULL)
  WHERE rn = 1
),
a AS (SELECT c.prompt_id, CASE WHEN p.kind = 'reasoned' THEN upper(regexp_replace(regexp_replace(CASE WHEN regexp_matches(coalesce(c.reply, ''), '(?is)<output>(.*?)</output>') THEN regexp_extract(coalesce(c.reply, ''), '(?is)<output>(.*?)</output>', 1) ELSE coalesce(c.reply, '') END, '^[\t\n\x0b\f\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ''), '[\t\n\x0b\f\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '')) ELSE c.reply END AS answer, p.labels
      FROM cur c JOIN prompts p USING (prompt_id))
SELECT prompt_id, count(*) AS answers, count(*) FILTER (WHERE list_contains(labels, answer)) AS in_vocabulary,
  (count(*) FILTER (WHERE list_contains(labels, answer)))::DOUBLE / count(*) AS share
FROM a GROUP BY prompt_id
