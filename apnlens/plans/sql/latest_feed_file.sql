-- The newest delivery: greatest modification second, then greatest path.
SELECT path, max(modified_at) AS modified_at, date_trunc('second', max(modified_at)) AS modified_second,
       COUNT(*) AS line_count
FROM feed_lines
GROUP BY path
ORDER BY modified_second DESC, path DESC
LIMIT 1
