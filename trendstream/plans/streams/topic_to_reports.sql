SELECT report, report_time, rank, term, count FROM snapshots WHERE origin = 'topic'
