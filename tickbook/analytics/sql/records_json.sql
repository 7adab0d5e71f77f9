-- Each match's deaths by victim and weapon as a JSON array.
-- uses: weapon_deaths
SELECT match_id,
       to_json(list(struct_pack(player_steamid, weapon, deaths) ORDER BY player_steamid, weapon))::VARCHAR AS data
FROM weapon_deaths
GROUP BY match_id
