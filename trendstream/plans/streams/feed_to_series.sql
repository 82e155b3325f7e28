SELECT report, term,
    list({'report_time': report_time, 'count': count} ORDER BY report_time) AS points
FROM snapshots WHERE origin = 'feed' GROUP BY ALL
