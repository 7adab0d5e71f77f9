-- Players connected by chains of repeated teammates.
-- uses: player_sides
WITH RECURSIVE links AS (
    SELECT a.steamid, b.steamid AS partner
    FROM player_sides a JOIN player_sides b USING (match_id, side)
    WHERE a.steamid <> 0 AND b.steamid NOT IN (0, a.steamid)
    GROUP BY 1, 2
    HAVING count(*) >= 2
), reached AS (
    SELECT steamid, steamid AS other FROM parse_players WHERE steamid <> 0
    UNION
    SELECT r.steamid, l.partner FROM reached r JOIN links l ON l.steamid = r.other
)
SELECT steamid, (SELECT count(*) FROM links l WHERE l.steamid = r.steamid) AS partners,
       min(other) AS circle_id, count(*) AS circle_size
FROM reached r
GROUP BY steamid
