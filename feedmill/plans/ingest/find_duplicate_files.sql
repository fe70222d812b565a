-- For each file, the earliest file with the same bytes.
SELECT
    file_id,
    first_value(file_id) OVER (PARTITION BY file_bytes ORDER BY arrived_at, file_id) AS first_file_id,
    count(*) OVER (PARTITION BY file_bytes) AS copies,
    file_id <> first_file_id AS is_repeat,
    octet_length(file_bytes) AS byte_count
FROM feed_files
