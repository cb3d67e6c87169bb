-- Every row of CTE na typed: ISO times parsed, labels stripped and title-cased ('Nan'
-- when missing), measures filled with 0 then parsed, cutoff flags parsed, time_deviation derived.
SELECT *, actual_time - osrm_time AS time_deviation FROM (
SELECT
  ingest_seq,
  feed_file,
  received_at,
  CASE WHEN regexp_full_match(trim(trip_creation_time, {{whitespace}}), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
       THEN try_cast(trim(trip_creation_time, {{whitespace}}) AS TIMESTAMP) END AS trip_creation_time,
  route_schedule_uuid,
  coalesce(array_to_string(list_transform(regexp_extract_all(trim(route_type, {{whitespace}}), '\p{L}+|\P{L}+'),
       lambda p: upper(p[1]) || lower(p[2:])), ''), 'Nan') AS route_type,
  trip_uuid,
  source_center,
  coalesce(array_to_string(list_transform(regexp_extract_all(trim(source_name, {{whitespace}}), '\p{L}+|\P{L}+'),
       lambda p: upper(p[1]) || lower(p[2:])), ''), 'Nan') AS source_name,
  destination_center,
  coalesce(array_to_string(list_transform(regexp_extract_all(trim(destination_name, {{whitespace}}), '\p{L}+|\P{L}+'),
       lambda p: upper(p[1]) || lower(p[2:])), ''), 'Nan') AS destination_name,
  CASE WHEN regexp_full_match(trim(od_start_time, {{whitespace}}), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
       THEN try_cast(trim(od_start_time, {{whitespace}}) AS TIMESTAMP) END AS od_start_time,
  CASE WHEN regexp_full_match(trim(od_end_time, {{whitespace}}), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
       THEN try_cast(trim(od_end_time, {{whitespace}}) AS TIMESTAMP) END AS od_end_time,
  start_scan_to_end_scan,
  CASE WHEN lower(trim(is_cutoff, {{whitespace}})) IN ('true', 't', 'yes', 'y', '1') THEN true
       WHEN lower(trim(is_cutoff, {{whitespace}})) IN ('false', 'f', 'no', 'n', '0') THEN false END AS is_cutoff,
  cutoff_factor,
  CASE WHEN regexp_full_match(trim(cutoff_timestamp, {{whitespace}}), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
       THEN try_cast(trim(cutoff_timestamp, {{whitespace}}) AS TIMESTAMP) END AS cutoff_timestamp,
  CASE WHEN regexp_full_match(trim(coalesce(actual_distance_to_destination, '0'), {{whitespace}}), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN CAST(trim(coalesce(actual_distance_to_destination, '0'), {{whitespace}}) AS DOUBLE) END AS actual_distance_to_destination,
  CASE WHEN regexp_full_match(trim(coalesce(actual_time, '0'), {{whitespace}}), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN CAST(trim(coalesce(actual_time, '0'), {{whitespace}}) AS DOUBLE) END AS actual_time,
  CASE WHEN regexp_full_match(trim(coalesce(osrm_time, '0'), {{whitespace}}), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN CAST(trim(coalesce(osrm_time, '0'), {{whitespace}}) AS DOUBLE) END AS osrm_time,
  CASE WHEN regexp_full_match(trim(coalesce(osrm_distance, '0'), {{whitespace}}), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN CAST(trim(coalesce(osrm_distance, '0'), {{whitespace}}) AS DOUBLE) END AS osrm_distance,
  CASE WHEN regexp_full_match(trim(coalesce(factor, '0'), {{whitespace}}), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN CAST(trim(coalesce(factor, '0'), {{whitespace}}) AS DOUBLE) END AS factor,
  CASE WHEN regexp_full_match(trim(coalesce(segment_actual_time, '0'), {{whitespace}}), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN CAST(trim(coalesce(segment_actual_time, '0'), {{whitespace}}) AS DOUBLE) END AS segment_actual_time,
  CASE WHEN regexp_full_match(trim(coalesce(segment_osrm_time, '0'), {{whitespace}}), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN CAST(trim(coalesce(segment_osrm_time, '0'), {{whitespace}}) AS DOUBLE) END AS segment_osrm_time,
  CASE WHEN regexp_full_match(trim(coalesce(segment_osrm_distance, '0'), {{whitespace}}), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN CAST(trim(coalesce(segment_osrm_distance, '0'), {{whitespace}}) AS DOUBLE) END AS segment_osrm_distance,
  CASE WHEN regexp_full_match(trim(coalesce(segment_factor, '0'), {{whitespace}}), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN CAST(trim(coalesce(segment_factor, '0'), {{whitespace}}) AS DOUBLE) END AS segment_factor
FROM na
)
