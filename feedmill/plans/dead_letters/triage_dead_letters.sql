-- Dead letters per provider and likely cause.
WITH matched AS (
    SELECT *, regexp_extract(entry_text, '(?s)^\[LINHA:\d{1,18}\]\[([^\]]+)\] (.*)', ['reason', 'payload']) AS part
    FROM dead_letter_log
)
SELECT
    provider,
    CASE
        WHEN coalesce(part.reason, '') = '' THEN 'torn'
        WHEN starts_with(part.reason, 'TIPO_INVALIDO') THEN 'wrong_type'
        WHEN starts_with(part.payload, chr(65279)) THEN 'stray_bom'
        WHEN part.payload LIKE '{%}' THEN 'bad_syntax'
        WHEN part.payload LIKE '{%' THEN 'bad_ending'
        WHEN part.payload LIKE '%{%' THEN 'bad_start'
        ELSE 'not_json'
    END AS cause,
    count(*) AS entries,
    count(*) / sum(count(*)) OVER (PARTITION BY provider) AS share,
    min(logged_at) AS first_logged,
    max(logged_at) AS last_logged
FROM matched
GROUP BY provider, cause
