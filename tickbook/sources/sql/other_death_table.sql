-- Logged destructions of objects with typed fields.
-- uses: log_events
SELECT file_name, seq, tick,
       try_cast(whole['attacker_steamid'] AS BIGINT) AS attacker_steamid, fields['attacker_name'] AS attacker_name,
       try_cast(whole['otherid'] AS INT) AS otherid, fields['othertype'] AS othertype,
       try_cast(whole['penetrated'] AS INT) AS penetrated, fields['weapon'] AS weapon,
       try_cast(whole['weapon_itemid'] AS BIGINT) AS weapon_itemid,
       try_cast(whole['weapon_fauxitemid'] AS DECIMAL(20, 0)) AS weapon_fauxitemid,
       try_cast(whole['weapon_originalowner_xuid'] AS BIGINT) AS weapon_originalowner_xuid
FROM log_events
WHERE event_name = 'other_death'
