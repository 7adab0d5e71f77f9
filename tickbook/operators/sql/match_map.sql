-- The map and checked date of each match.
-- uses: checked_headers
SELECT match_id, map_name AS match_map, match_date FROM checked_headers
