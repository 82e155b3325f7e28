WITH split AS (
    SELECT *, regexp_split_to_array(text, '\r\n|[\n-\r\x1c-\x1e\x85\x{2028}\x{2029}]') AS parts,
        if(parts[-1] = '', parts[:-2], parts) AS lines
    FROM latest_deliveries WHERE text IS NOT NULL
)
SELECT post_id, user_id, row_number() OVER (PARTITION BY user_id ORDER BY post_id DESC) AS position,
    concat(screen_name, ' ', post_id, chr(10), 'Date: ', created_at, chr(10),
        'In-Reply-To: ' || nullif(in_reply_to_status_id, 0) || chr(10),
        array_to_string([chr(10) || '    ' || line FOR line IN lines], '')) AS entry
FROM split
