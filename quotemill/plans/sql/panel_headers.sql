SELECT file_id, (place - 1)::INT AS position, cell, regexp_extract(cell, '^(.*)__(.*)$', 1) AS ticker,
       replace(lower(regexp_extract(cell, '^(.*)__(.*)$', 2)), ' ', '_') AS field
FROM (SELECT file_id, unnest(cells) AS cell, generate_subscripts(cells, 1) AS place
      FROM panel_lines WHERE line_no = 0)
WHERE place > 1
