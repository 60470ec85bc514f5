WITH texts AS (
    SELECT file_name, line_no, regexp_replace(raw_line, '\r\z', '') AS text FROM shipment_extract
), fields AS (
    SELECT file_name, line_no, string_split(text, '|') AS f
    FROM texts
    WHERE text NOT IN ('', 'order_id|locality_id|address|shipped_at')
), judged AS (
    SELECT *,
        CASE
            WHEN len(f) <> 4 THEN 'field_count'
            WHEN NOT regexp_full_match(f[1], '[0-9]{0,18}') THEN 'bad_id'
            WHEN NOT regexp_full_match(f[2], '[0-9]{0,18}') THEN 'bad_id'
            WHEN f[4] = '' THEN 'ok'
            WHEN length(f[4]) = 19 AND f[4] >= '0001'
                AND strftime(try_cast(f[4] AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = f[4] THEN 'ok'
            ELSE 'bad_time'
        END AS status
    FROM fields
)
SELECT file_name, line_no, status,
    CASE WHEN status = 'ok' THEN try_cast(f[1] AS BIGINT) END AS order_id,
    CASE WHEN status = 'ok' THEN try_cast(f[2] AS BIGINT) END AS locality_id,
    CASE WHEN status = 'ok' THEN nullif(f[3], '') END AS address,
    CASE WHEN status = 'ok' THEN try_cast(f[4] || '+00' AS TIMESTAMPTZ) END AS shipped_at
FROM judged
