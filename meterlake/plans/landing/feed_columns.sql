-- The required and optional columns of each feed's files.
SELECT
    feed,
    entity,
    feed || '_' || entity || '.csv' AS file_name,
    required,
    optional,
    list_concat(required, optional) AS own
FROM (VALUES
    ('utility1', 'service_points',
        ['service_point_id', 'service_point_number', 'service_point_street', 'service_point_city',
            'service_point_zip', 'service_point_state'],
        ['installed_at', 'removed_at', 'created', 'updated']),
    ('utility1', 'meters', ['meter_id'], ['meter_type', 'meter_category']),
    ('utility1', 'intervals',
        ['service_delivery_point_id', 'meter_id', 'channel', 'duration', 'value', 'quality',
            'timestamp'],
        ['last_update_time', 'exported_at']),
    ('utility2', 'service_points',
        ['premise_id', 'premise_house_num', 'premise_street', 'premise_city', 'premise_zip',
            'premise_region'],
        ['premise_house_supp', 'created_date']),
    ('utility2', 'meters',
        ['meter_id', 'meter_number', 'meter_type', 'premise_id'],
        ['meter_channel', 'installed_at', 'removed_at', 'created', 'updated']),
    ('utility2', 'intervals',
        ['meter_id', 'timestamp', 'duration', 'value', 'quality', 'channel'], [])
) feeds (feed, entity, required, optional)
