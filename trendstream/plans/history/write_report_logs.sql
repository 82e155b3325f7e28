WITH windowed AS (
    SELECT first_tag AS term, time_bucket(INTERVAL 10 MINUTE, received_at)
        + unnest(range(1, 7)) * INTERVAL 10 MINUTE AS report_time
    FROM deliveries WHERE first_tag IS NOT NULL
),
listed AS (
    SELECT report_time, count(*) AS count,
        row_number() OVER (PARTITION BY report_time ORDER BY count(*) DESC, term) AS rank,
        replace(replace(regexp_replace(term, $$[\\']$$, '\\\0', 'g'), chr(10), '\n'), chr(13), '\r')
            AS escaped
    FROM windowed GROUP BY report_time, term
    QUALIFY rank <= 10
)
SELECT report_time, '[' || string_agg(
    printf($${'timestamp': datetime.datetime(%s), 'hashtag': '%s', 'count': %d}$$,
        strftime(report_time, '%Y, %-m, %-d, %-H, %-M'), escaped, count),
    ', ' ORDER BY rank) || ']' AS line
FROM listed GROUP BY report_time
