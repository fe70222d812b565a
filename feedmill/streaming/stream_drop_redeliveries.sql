-- The fingerprint of each distinct line.
SELECT DISTINCT
    provider,
    delivery_id,
    line_number,
    coalesce(sha256(raw_line), '') AS line_sha256,
    coalesce(strlen(raw_line), 0) AS byte_length
FROM feed_lines
