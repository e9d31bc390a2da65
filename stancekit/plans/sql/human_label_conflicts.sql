-- Posts whose human judgements disagree.
WITH j AS (SELECT DISTINCT label_id, post_id, human_label FROM human_labels WHERE human_label IS NOT NULL)
SELECT post_id, count(*) AS judgements, list_sort(list(DISTINCT human_label)) AS labels
FROM j GROUP BY post_id HAVING count(DISTINCT human_label) >= 2
