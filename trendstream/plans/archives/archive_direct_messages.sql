WITH incoming AS (
    SELECT owner_name AS archive, message_id AS item_id, max_by(concat(
        strftime(sent_at, '%Y-%m-%d %H:%M:%S UTC <'), sender_screen_name, '> @',
        recipient.screen_name, ' ', replace(replace(text, chr(10), '\n'), chr(13), '\r')),
        box) AS rest
    FROM (
        SELECT *, try_strptime(regexp_extract(created_at, '^\w{3},? (.{26})$', 1),
            ['%b %d %H:%M:%S +0000 %Y', '%d %b %Y %H:%M:%S +0000']) AS sent_at
        FROM direct_messages
    )
    WHERE box IN ('received', 'sent') AND text IS NOT NULL AND sent_at IS NOT NULL
    GROUP BY ALL
)
SELECT archive, item_id AS message_id, item_id || ' ' || coalesce(incoming.rest, saved.rest) AS line
FROM incoming
FULL JOIN (FROM archive_lines WHERE folder = 'messages') AS saved USING (archive, item_id)
