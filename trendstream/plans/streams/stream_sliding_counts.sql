SELECT report, report_time AS window_end, term, count
FROM window_counts WHERE origin = 'posts' AND report IN ('hashtags', 'participants')
