-- Each connect with the disconnect that directly follows it.
WITH followed AS (
    SELECT *, CASE WHEN NOT lead(connects) OVER in_order THEN lead(tick) OVER in_order END AS disconnect_tick
    FROM (
        SELECT DISTINCT match_id, player_steamid AS steamid, tick, event_name = 'player_connect_full' AS connects
        FROM player_events
        WHERE event_name IN ('player_connect_full', 'player_disconnect') AND player_steamid <> 0
    )
    WINDOW in_order AS (PARTITION BY match_id, steamid ORDER BY tick, connects)
)
SELECT match_id, steamid, row_number() OVER (PARTITION BY match_id, steamid ORDER BY tick) AS session_no,
       tick AS connect_tick, disconnect_tick,
       EXISTS (SELECT 1 FROM round_end r WHERE r.match_id = f.match_id AND r.tick > disconnect_tick) AS left_early
FROM followed f
WHERE connects
