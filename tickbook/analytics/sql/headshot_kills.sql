-- The attackers with a headshot kill.
-- uses: kill_summary
SELECT match_id, attacker_steamid, headshot_kills FROM kill_summary WHERE headshot_kills > 0
