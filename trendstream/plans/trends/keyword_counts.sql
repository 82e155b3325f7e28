SELECT report_time, rank, term, count
FROM window_counts WHERE origin = 'posts' AND report = 'keywords'
