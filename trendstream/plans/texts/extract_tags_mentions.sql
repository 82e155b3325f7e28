SELECT post_id, received_at,
    regexp_extract_all(text, '#[^\t-\r\x1c-\x1f\x85\pZ]+') AS tags,
    regexp_extract_all(text, '@[^\t-\r\x1c-\x1f\x85\pZ]+') AS mentions,
    regexp_replace(regexp_replace(text, '#[^\t-\r\x1c-\x1f\x85\pZ]+', '[\0]', 'g'),
        '@[^\t-\r\x1c-\x1f\x85\pZ]+', '{\0}', 'g') AS marked_text
FROM distinct_deliveries WHERE text IS NOT NULL
