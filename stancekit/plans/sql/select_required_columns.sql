-- post_id, topic and tweet of every annotation row.
SELECT post_id, topic, tweet FROM annotations
