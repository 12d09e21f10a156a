-- The data lines of the archived files, with their fields matched by header name.
WITH lines AS (
    SELECT file_path, generate_subscripts(texts, 1)::INTEGER AS line_no, unnest(texts) AS line
    FROM (SELECT file_path, string_split(replace(content, chr(13) || chr(10), chr(10)), chr(10)) AS texts
          FROM snapshot_files)
),
split AS (
    SELECT *,
           regexp_full_match(line || ',', '(("([^"]|"")*"([^",][^,]*)?|[^",][^,]*)?,)*') AS closed,
           list_transform(
               regexp_extract_all(line || ',', '("(?:[^"]|"")*"(?:[^",][^,]*)?|[^",][^,]*|),', 1),
               lambda field: CASE WHEN starts_with(field, '"')
                   THEN replace(regexp_extract(field, '^"((?:[^"]|"")*)"', 1), '""', '"')
                        || regexp_replace(field, '^"(?:[^"]|"")*"', '')
                   ELSE field END) AS fields
    FROM lines
),
matched AS (
    SELECT l.file_path, l.line_no, l.closed AND h.closed AND len(l.fields) = len(h.fields) AS good,
           CASE WHEN good THEN l.fields END AS cells,
           list_transform(h.fields, lambda name: lower(name)) AS header
    FROM split l JOIN split h ON h.file_path = l.file_path AND h.line_no = 1
    WHERE l.line_no > 1 AND l.line <> ''
)
SELECT file_path, line_no, good,
       nullif(cells[list_position(header, 'on_ground')], '') AS on_ground,
       nullif(cells[list_position(header, 'flightid')], '') AS flightid,
       nullif(cells[list_position(header, 'time')], '') AS time,
       nullif(cells[list_position(header, 'airlines')], '') AS airlines,
       nullif(cells[list_position(header, 'model')], '') AS model,
       nullif(cells[list_position(header, 'distance')], '') AS distance,
       nullif(cells[list_position(header, 'depart')], '') AS depart,
       nullif(cells[list_position(header, 'arrival')], '') AS arrival,
       nullif(cells[list_position(header, 'origin_continent')], '') AS origin_continent,
       nullif(cells[list_position(header, 'destination_continent')], '') AS destination_continent,
       nullif(cells[list_position(header, 'zonename')], '') AS zonename
FROM matched
