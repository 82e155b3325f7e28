SELECT report_time, rank, term, count
FROM snapshots WHERE origin = 'posts' AND report = 'participants'
