-- Latest judgement per post and coder.
SELECT post_id, annotator, label_id, human_label, labelled_at FROM (
  SELECT *, row_number() OVER (PARTITION BY post_id, annotator ORDER BY labelled_at DESC, label_id DESC) AS rn
  FROM human_labels)
WHERE rn = 1
