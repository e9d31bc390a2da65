-- Every post text put into every prompt template.
SELECT a.post_id, p.prompt_id, CASE WHEN a.tweet IS NULL THEN NULL ELSE replace(p.template, '{tweet}', a.tweet) END AS prompt
FROM annotations a CROSS JOIN prompts p
