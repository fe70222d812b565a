-- The parts of each logged dead letter.
WITH matched AS (
    SELECT
        entry_id,
        regexp_extract(entry_text, '(?s)^\[LINHA:(\d{1,18})\]\[([^\]]+)\] (.*)', ['line', 'reason', 'payload']) AS part
    FROM dead_letter_log
)
SELECT
    entry_id,
    coalesce(part.reason <> '', false) AS well_formed,
    try_cast(part.line AS BIGINT) AS line_number,
    if(well_formed, part.reason, NULL) AS reason,
    if(well_formed, part.payload, NULL) AS payload
FROM matched
