-- Logged deaths with typed fields.
-- uses: log_events
SELECT file_name, seq, tick,
       try_cast(whole['attacker_steamid'] AS BIGINT) AS attacker_steamid,
       try_cast(whole['player_steamid'] AS BIGINT) AS player_steamid,
       try_cast(whole['assister'] AS BIGINT) AS assister,
       CASE lower(fields['headshot']) WHEN 'true' THEN true WHEN 'false' THEN false END AS headshot,
       fields['weapon'] AS weapon
FROM log_events
WHERE event_name = 'player_death'
