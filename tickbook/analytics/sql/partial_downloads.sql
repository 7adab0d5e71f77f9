-- Held recordings shorter than their latest offer.
SELECT file_name, octet_length(content) AS held_bytes, size_bytes AS offered_bytes, server_name
FROM recordings JOIN (
    SELECT * FROM server_listing
    WHERE size_bytes IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY listed_at DESC, size_bytes DESC, server_name) = 1
) USING (file_name)
WHERE ends_with(file_name, '.dem') AND size_bytes > held_bytes
