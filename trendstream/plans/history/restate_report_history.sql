WITH first_edition AS (
    SELECT report_time, term, count(*) AS first_count,
        row_number() OVER (PARTITION BY report_time ORDER BY count(*) DESC, term)::INT AS first_rank
    FROM windowed_terms WHERE origin = 'posts' AND report = 'hashtags' AND received_at < report_time
    GROUP BY report_time, term
    QUALIFY first_rank <= 10
),
final_edition AS (FROM snapshots WHERE origin = 'posts' AND report = 'hashtags')
SELECT report_time, term, first_rank, first_count, rank AS final_rank, count AS final_count
FROM first_edition FULL JOIN final_edition USING (report_time, term)
