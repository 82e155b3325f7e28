SELECT folder, archive, item_id, rest,
    try_strptime(part.day || part.zoned || part.iso, '%Y-%m-%d%H:%M:%S') AS posted_at,
    CASE WHEN posted_at IS NOT NULL THEN part.author END AS author,
    CASE WHEN posted_at IS NOT NULL THEN part.body END AS body
FROM (
    SELECT *, regexp_extract(rest,
        '(?s)^(\d{4}-\d\d-\d\d)(?: (\d\d:\d\d:\d\d) UTC|T(\d\d:\d\d:\d\d)\+00:00) <([^>]*)> ?(.*)',
        ['day', 'zoned', 'iso', 'author', 'body']) AS part
    FROM archive_lines
)
