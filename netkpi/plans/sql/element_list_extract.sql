WITH h AS (SELECT string_split(line, ';') AS names FROM element_list WHERE line_no = 0),
d AS (SELECT DISTINCT line FROM element_list WHERE line_no <> 0),
f AS (SELECT string_split(line, ';') AS p FROM d WHERE len(string_split(line, ';')) = 6)
SELECT p[list_position(names, 'Equipo')] AS equipo, p[list_position(names, 'Puerta')] AS puerta,
       p[list_position(names, 'Descripcion')] AS descripcion, p[list_position(names, 'Pestana')] AS pestana
FROM f, h
