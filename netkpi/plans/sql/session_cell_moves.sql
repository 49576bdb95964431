WITH
-- include: session_rows
first_ AS (SELECT *, row_number() OVER (PARTITION BY imsi, segment_start_time ORDER BY kafka_timestamp, broker_id, kafka_partition, kafka_offset) AS rn
           FROM c WHERE reason IS NULL),
p AS (SELECT imsi, CAST(epoch_ms(segment_start_time) AS DATE) AS day,
             list_concat([lte_start_cell_name], list_transform(nr_cells, lambda x: x.nr_cell_label)) AS path FROM first_ WHERE rn = 1),
s AS (SELECT imsi, day, path, unnest(range(1, len(path))) AS i FROM p),
m AS (SELECT imsi, day, path[i] AS from_cell, path[i + 1] AS to_cell, path[i + 2] AS next FROM s WHERE path[i] <> path[i + 1])
SELECT day, from_cell, to_cell, count(*) AS moves, count(DISTINCT imsi) AS subscribers, count(CASE WHEN next = from_cell THEN 1 END) AS returns
FROM m GROUP BY ALL
