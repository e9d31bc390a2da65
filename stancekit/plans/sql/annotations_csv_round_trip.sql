-- A lossless CSV round trip returns the texts unchanged.
SELECT post_id, topic, tweet FROM annotations
