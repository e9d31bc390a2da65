-- Normalised judgements and whether each is valid.
WITH j AS (SELECT DISTINCT label_id, post_id, human_label FROM human_labels),
n AS (SELECT *, upper(regexp_replace(regexp_replace(human_label, '^[\t\n\x0b\f\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ''), '[\t\n\x0b\f\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '')) AS cleaned FROM j)
SELECT label_id, post_id, human_label AS raw_label,
  CASE WHEN cleaned IN ('LEFT', 'RIGHT', 'NEUTRAL') THEN cleaned END AS label,
  coalesce(cleaned IN ('LEFT', 'RIGHT', 'NEUTRAL'), false) AS valid
FROM n
