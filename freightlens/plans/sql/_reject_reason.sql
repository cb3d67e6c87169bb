CASE
  WHEN trip_creation_time IS NULL THEN 'missing trip_creation_time'
  WHEN source_center IS NULL OR trim(source_center, {{whitespace}}) = ''
    OR source_name IS NULL OR trim(source_name, {{whitespace}}) = '' THEN 'missing source'
  WHEN destination_center IS NULL OR trim(destination_center, {{whitespace}}) = ''
    OR destination_name IS NULL OR trim(destination_name, {{whitespace}}) = '' THEN 'missing destination'
  WHEN trip_uuid IS NULL OR trim(trip_uuid, {{whitespace}}) = '' THEN 'missing trip_uuid'
END
