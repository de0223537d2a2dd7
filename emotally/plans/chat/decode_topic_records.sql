-- The chat topic as text. A value that is not UTF-8 is cut into characters by the byte ranges of
-- the Unicode standard, and each piece that is not a whole character becomes U+FFFD.
SELECT
    partition_no,
    record_offset,
    ts,
    coalesce(
        try(decode(record_value)),
        array_to_string([
            coalesce(try(decode(unhex(piece))), chr(65533))
            FOR piece IN regexp_extract_all(
                hex(record_value),
                '(F0[9AB].|F[123][89AB].|F48.)([89AB].){0,2}'
                || '|(E0[AB].|ED[89].|E[1-9ABCEF][89AB].)([89AB].)?'
                || '|(C[2-9A-F]|D.)[89AB].|..'
            )
        ], '')
    ) AS line
FROM chat_records
WHERE topic = 'chat' AND record_value IS NOT NULL
