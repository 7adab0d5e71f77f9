-- Size, hashes and date of each recording. The CRC-32 is worked out bit by bit from its reversed polynomial.
SELECT file_name, octet_length(content) AS size_bytes,
       printf('%08x', xor(4294967295, list_reduce(
           [('0x' || pair)::BIGINT FOR pair IN regexp_extract_all(hex(content), '..')],
           lambda crc, byte: list_reduce(
               range(8), lambda bits, step: xor(bits >> 1, (bits & 1) * 3988292384), xor(crc, byte)),
           4294967295
       ))) AS match_id,
       sha256(content) AS sha256, right(left(file_name, -7), 10) AS date_text,
       CASE WHEN date_text SIMILAR TO '\d{4}-\d{2}-\d{2}' AND date_text NOT LIKE '0000%'
            THEN try_cast(date_text AS DATE) END AS match_date
FROM recordings
WHERE ends_with(file_name, '.dem')
