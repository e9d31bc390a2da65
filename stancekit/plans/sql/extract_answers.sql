-- Tagged answer of every reply, stripped and upper-cased.
SELECT reply_id, post_id, prompt_id, upper(regexp_replace(regexp_replace(CASE WHEN regexp_matches(coalesce(reply, ''), '(?is)<output>(.*?)</output>') THEN regexp_extract(coalesce(reply, ''), '(?is)<output>(.*?)</output>', 1) ELSE coalesce(reply, '') END, '^[\t\n\x0b\f\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ''), '[\t\n\x0b\f\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '')) AS prediction FROM replies
