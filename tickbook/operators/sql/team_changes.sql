-- The team that each human player joined on a tick.
SELECT match_id, player_steamid AS steamid, tick, min(team) AS team
FROM player_events
WHERE event_name = 'player_team' AND team IN (2, 3) AND player_steamid <> 0
GROUP BY ALL
