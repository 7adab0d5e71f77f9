-- A report of each match's kills by player and weapon.
-- uses: report_frames, weapon_kills
SELECT *, coalesce((
    SELECT to_json(list(struct_pack(attacker_steamid, weapon, kills) ORDER BY attacker_steamid, weapon))::VARCHAR
    FROM weapon_kills k
    WHERE k.match_id = f.match_id
), '[]') AS data
FROM report_frames f
