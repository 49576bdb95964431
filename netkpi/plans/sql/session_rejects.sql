WITH
-- include: session_rows
x AS (SELECT 1)
SELECT broker_id, kafka_partition, kafka_offset, reason FROM c WHERE reason IS NOT NULL
