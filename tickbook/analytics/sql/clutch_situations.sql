-- The first moment in a round at which a team had one player left.
-- uses: round_spans, team_changes
WITH members AS (
    SELECT match_id, after_tick, end_tick, winner, steamid, arg_max(team, tick) AS team
    FROM round_spans JOIN team_changes USING (match_id)
    WHERE tick <= end_tick
    GROUP BY ALL
), fates AS (
    SELECT *, (SELECT min(tick) FROM player_death d
               WHERE d.match_id = m.match_id AND d.player_steamid = m.steamid
                 AND tick > after_tick AND tick <= end_tick) AS died
    FROM members m
), living AS (
    SELECT match_id, end_tick, winner, team, moment, count(*) AS alive, min(steamid) AS steamid
    FROM fates
    JOIN (SELECT DISTINCT match_id, end_tick, died AS moment FROM fates WHERE died IS NOT NULL)
        USING (match_id, end_tick)
    WHERE died IS NULL OR died > moment
    GROUP BY ALL
)
SELECT match_id, end_tick, own.team, own.steamid, moment AS clutch_tick, other.alive AS opponents,
       coalesce(own.winner = own.team, false) AS won
FROM living own JOIN living other USING (match_id, end_tick, moment)
WHERE own.team <> other.team AND own.alive = 1
QUALIFY row_number() OVER (PARTITION BY match_id, end_tick, own.team ORDER BY moment) = 1
