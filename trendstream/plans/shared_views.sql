-- Views that the queries' SQL statements share. All times are UTC timestamps without a zone.
-- [\t-\r\x1c-\x1f\x85\pZ] is the white space of these tables.
WITH
deliveries AS (
    SELECT * REPLACE (make_timestamp(epoch_us(received_at)) AS received_at),
        CASE
            WHEN regexp_full_match(created_at, '\w{3} \w{3} \d\d \d\d:\d\d:\d\d \+0000 \d{4}')
                THEN try_strptime(created_at[5:], '%b %d %H:%M:%S +0000 %Y')
            WHEN regexp_full_match(created_at, '\w{3}, \d\d \w{3} \d{4} \d\d:\d\d:\d\d \+0000')
                THEN try_strptime(created_at[6:], '%d %b %Y %H:%M:%S +0000')
        END AS posted_at,
        nullif(lower(entities.hashtags[1].text), '') AS first_tag,
        [lower(tag.text) FOR tag IN entities.hashtags IF tag.text <> ''] AS tags,
        regexp_extract_all(lower(text), '[^\t-\r\x1c-\x1f\x85\pZ]+') AS tokens
    FROM posts
),
dated_deliveries AS (SELECT * FROM deliveries WHERE posted_at IS NOT NULL),
distinct_deliveries AS (SELECT DISTINCT ON (post_id, received_at) * FROM deliveries),
latest_deliveries AS (
    SELECT * FROM deliveries
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at DESC) = 1
),

list_words AS (
    SELECT DISTINCT list_name, lang, regexp_replace(
        replace(entry, chr(65279), ''),
        '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g') AS word
    FROM word_lists WHERE word <> ''
),
stop_words AS (
    SELECT word FROM list_words WHERE list_name IN ('english', 'spanish') UNION SELECT 'rt'
),
watch_words AS (SELECT DISTINCT word FROM list_words WHERE list_name = 'watch'),

feed AS (
    SELECT * REPLACE (make_timestamp(epoch_us(received_at)) AS received_at),
        CASE WHEN try(json_type(line)) = 'OBJECT' THEN try_cast(line AS JSON) END AS message
    FROM feed_lines
),
records AS (
    SELECT * REPLACE (make_timestamp(epoch_us(record_time)) AS record_time),
        try(decode(record_value)) AS utf8_value
    FROM topic_records
),
post_records AS (
    SELECT *, CASE WHEN try(json_type(utf8_value)) = 'OBJECT'
        THEN try_cast(utf8_value AS JSON) END AS message
    FROM records WHERE topic = 'posts'
),
-- The lines of the feed and the records of the post topic, told apart by `origin`.
messages AS (
    SELECT *,
        (message ->> '$.id')::BIGINT AS post_id,
        message ->> '$.text' AS text,
        message ->> '$.user.screen_name' AS screen_name,
        try_strptime(regexp_extract(message ->> '$.created_at', '^\w{3},? (.{26})$', 1),
            ['%b %d %H:%M:%S +0000 %Y', '%d %b %Y %H:%M:%S +0000']) AS posted_at,
        nullif(lower(message ->> '$.entities.hashtags[0].text'), '') AS first_tag,
        regexp_extract_all(lower(text), '[^\t-\r\x1c-\x1f\x85\pZ]+') AS tokens
    FROM (
        SELECT 'feed' AS origin, received_at AS time, * FROM feed
        UNION ALL BY NAME
        SELECT 'topic' AS origin, record_time AS time, * FROM post_records
    )
),

-- The terms and snapshots of the four standard reports, for the origins posts, feed and topic.
term_sources AS NOT MATERIALIZED (
    SELECT origin, time, received_at, first_tag, screen_name, tokens FROM messages
    WHERE origin = 'topic' OR strlen(line) <= 1048542
    UNION ALL
    SELECT 'posts', posted_at, received_at, first_tag, screen_name, tokens FROM dated_deliveries
),
term_tokens AS NOT MATERIALIZED (
    SELECT origin, time, received_at, unnest(tokens) AS term FROM term_sources
),
terms AS (
    SELECT origin, time, received_at, first_tag AS term, 'hashtags' AS report
    FROM term_sources WHERE first_tag <> ''
    UNION ALL
    SELECT origin, time, received_at, screen_name, 'participants'
    FROM term_sources WHERE screen_name <> ''
    UNION ALL
    SELECT *, 'words' FROM term_tokens WHERE term NOT IN (FROM stop_words)
    UNION ALL
    SELECT *, 'keywords' FROM term_tokens WHERE term IN (FROM watch_words)
),
report_settings(report, lookback, cadence, size) AS (
    VALUES ('hashtags', INTERVAL 1 HOUR, INTERVAL 10 MINUTE, 10),
        ('words', INTERVAL 1 HOUR, INTERVAL 10 MINUTE, 10),
        ('participants', INTERVAL 12 HOUR, INTERVAL 1 HOUR, 10),
        ('keywords', INTERVAL 1 HOUR, INTERVAL 1 HOUR, 6)
),
windowed_terms AS (
    SELECT *, unnest(generate_series(
        time_bucket(cadence, time) + cadence, time + lookback, cadence)) AS report_time
    FROM terms JOIN report_settings USING (report)
),
window_counts AS (
    SELECT origin, report, size, report_time, term, count(*) AS count,
        row_number() OVER (
            PARTITION BY origin, report, report_time ORDER BY count(*) DESC, term)::INT AS rank
    FROM windowed_terms GROUP BY origin, report, size, report_time, term
),
snapshots AS (SELECT * FROM window_counts WHERE rank <= size),

split_archive_lines AS (
    SELECT folder, file_name AS archive, try_cast(split_part(line, ' ', 1) AS BIGINT) AS item_id,
        line[strpos(line, ' ') + 1:] AS rest, line, line_id
    FROM (
        SELECT * REPLACE (regexp_replace(
            line, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g') AS line)
        FROM saved_lines WHERE folder IN ('timelines', 'messages')
    )
),
archive_lines AS (
    SELECT folder, archive, item_id, rest FROM split_archive_lines
    WHERE regexp_matches(line, '^\d{1,18} ')
    QUALIFY row_number() OVER (PARTITION BY folder, archive, item_id ORDER BY line_id DESC) = 1
),
archived_posts AS (
    SELECT post_id, post.user_id AS author_id, concat(
        strftime(posted_at, '%Y-%m-%d %H:%M:%S UTC <'),
        coalesce(nullif(post.screen_name, ''), author.screen_name), '> ',
        replace(replace(coalesce(
            'RT @' || coalesce(nullif(retweeted_status.screen_name, ''), original.screen_name, '')
                || ': ' || retweeted_status.text,
            text), chr(10), '\n'), chr(13), '\r')) AS rest
    FROM latest_deliveries AS post
    LEFT JOIN accounts AS author ON author.user_id = post.user_id
    LEFT JOIN accounts AS original ON original.user_id = retweeted_user_id
    WHERE text IS NOT NULL AND posted_at IS NOT NULL
),

-- Every URL that each known URL leads through within ten hops.
redirect_walks AS (
    WITH RECURSIVE walk(url, visited) AS (
        SELECT url, [url] FROM redirects
        UNION ALL
        SELECT walk.url, list_append(visited, target_url)
        FROM walk JOIN redirects ON redirects.url = visited[-1]
        WHERE target_url IS NOT NULL AND len(visited) <= 10
    )
    SELECT url, max_by(visited, len(visited)) AS visited FROM walk GROUP BY url
),

readings AS (
    SELECT * REPLACE (make_timestamp(epoch_us(recorded_at)) AS recorded_at) FROM sensor_readings
),
finite_readings AS (SELECT * FROM readings WHERE isfinite(reading)),
windowed_readings AS (
    SELECT *, time_bucket(INTERVAL 30 SECOND, recorded_at)
        + unnest([INTERVAL 30 SECOND, INTERVAL 60 SECOND]) AS window_end
    FROM finite_readings
),
numbered_readings AS (
    SELECT *, row_number() OVER (
        PARTITION BY client_id, sensor_name ORDER BY recorded_at, reading_id) AS position
    FROM finite_readings
),
binned_readings AS (
    SELECT *, 'constant' AS scheme,
        len([b FOR b IN range(11) IF reading >= 10 * b])::INT AS bin,
        CASE WHEN bin > 0 THEN 10 * (bin - 1) END::DOUBLE AS lower_edge, bin = 11 AS overflows
    FROM finite_readings
    UNION ALL
    SELECT *, 'linear', len([b FOR b IN range(1, 11) IF reading >= b * (b + 1)])::INT AS bin,
        bin * (bin + 1), bin = 10
    FROM finite_readings WHERE reading >= 0
)
