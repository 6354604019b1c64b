SELECT * FROM (
    SELECT * EXCLUDE (content, lines), lines[1] AS header, generate_subscripts(lines, 1) AS line_no,
           unnest(lines) AS line
    FROM (SELECT *, regexp_split_to_array(content, '\r?\n') AS lines FROM ${_downloads} WHERE is_chain)
)
WHERE line_no > 1 AND line <> ''
