WITH attachments AS (
    SELECT *, make_timestamp(epoch_us(received_at)) AS in_utc FROM activity_attachments
)
SELECT attachment_id, id_tramitacao,
       regexp_replace(regexp_replace(file_name, '[\x00-\x08\x0B\x0C\x0E-\x1F]', '', 'g'),
                      '\r\n|\r', chr(10), 'g') AS file_name,
       CASE WHEN in_utc >= '1900-01-01' THEN strftime(in_utc, '%Y-%m-%d %H:%M:%S') END
           AS received_at,
       CASE WHEN document_date >= '1900-01-01' THEN document_date::VARCHAR END AS document_date,
       fee, to_json(tags)::VARCHAR AS tags, to_json(origin)::VARCHAR AS origin,
       hex(digest) AS digest
FROM attachments
