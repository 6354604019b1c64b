-- Covers one level of inner divs and the common entities. The tests check the rest against an HTML parser.
WITH visible AS (
    SELECT *, regexp_replace(html, '(?s)<!--.*?-->|<script.*?</script>', '', 'g') AS page FROM ${_polls}
), texts AS (
    SELECT poll_id, polled_at, [
        regexp_replace(found[1], '<[^>]*>', '', 'g')
            .replace('&middot;', '·').replace('&#183;', '·').replace('&nbsp;', chr(160)).replace('&amp;', '&')
        FOR found IN [
            regexp_extract_all(
                page, '(?s)<div[^>]* class=["'']YMlKec fxKbKc["''][^>]*>((?:<div.*?</div>|.)*?)</div>', 1
            ),
            regexp_extract_all(
                page, '(?s)<div[^>]* class=["''][^"'']*\bygUjEc\b[^>]*>((?:<div.*?</div>|.)*?)</div>', 1
            )
        ]
    ] AS text
    FROM visible
), cut AS (
    SELECT *, regexp_replace(text[1], '^[\s\pZ]+|,|[\s\pZ]+$', '', 'g') AS digits,
           regexp_replace(split_part(split_part(text[2], ' · ', 1), ' GMT', 1), '[\s\pZ]+', ' ', 'g') AS stamp
    FROM texts
)
SELECT poll_id, text[1] AS price_text, text[2] AS time_text,
       CASE WHEN digits SIMILAR TO '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?' THEN digits::DOUBLE END AS value,
       try_strptime(stamp || ' ' || year(polled_at), '%b %d, %I:%M:%S %p %Y') AS datetime
FROM cut
