-- The queue once all listings have arrived.
SELECT server_name, file_name, count(DISTINCT listed_at) AS polls, max(listed_at) AS last_listed_at,
       max(largest) AS size_bytes, count(DISTINCT listed_at) FILTER (l.size_bytes = largest) >= 2 AS settled
FROM (SELECT *, max(size_bytes) OVER (PARTITION BY server_name, file_name) AS largest FROM server_listing) l
ANTI JOIN recordings USING (file_name)
WHERE ends_with(file_name, '.dem')
GROUP BY server_name, file_name
