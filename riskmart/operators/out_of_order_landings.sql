-- Landings overtaken by a later-exported landing that landed earlier.
SELECT l.landing_id, l.file_name, l.exported_at, l.landed_at, count(*) AS overtaken_by,
  CAST(floor(epoch_us(l.landed_at - l.exported_at) / 1000000.0) AS BIGINT) AS delay_seconds
FROM landed_files l JOIN landed_files m ON m.exported_at > l.exported_at AND m.landed_at < l.landed_at
GROUP BY l.landing_id, l.file_name, l.exported_at, l.landed_at
