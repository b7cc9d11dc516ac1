SELECT
    line_seq,
    file_path,
    feed,
    cells['service_delivery_point_id'] AS service_delivery_point_id,
    cells['meter_id'] AS meter_id,
    cells['channel'] AS channel,
    cells['duration'] AS duration,
    cells['value'] AS value,
    cells['quality'] AS quality,
    cells['timestamp'] AS "timestamp",
    cells['last_update_time'] AS last_update_time,
    cells['exported_at'] AS exported_at
FROM landed_records
WHERE entity = 'intervals'
