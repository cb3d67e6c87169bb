WITH both_values AS (
  SELECT trip_uuid, ingest_seq, unnest([
    {'field': 'actual_time', 'stored': f.actual_time, 'sent': r.actual_time},
    {'field': 'osrm_time', 'stored': f.osrm_time, 'sent': r.osrm_time},
    {'field': 'time_deviation', 'stored': f.time_deviation, 'sent': r.time_deviation},
    {'field': 'actual_distance_to_destination', 'stored': f.actual_distance_to_destination, 'sent': r.actual_distance_to_destination},
    {'field': 'osrm_distance', 'stored': f.osrm_distance, 'sent': r.osrm_distance},
    {'field': 'segment_factor', 'stored': f.segment_factor, 'sent': r.segment_factor}]) AS v
  FROM ({{first_rows}}) r JOIN fact_trips f USING (trip_uuid)
)
SELECT trip_uuid, v.field AS field, ingest_seq, v.stored AS stored_value, v.sent AS sent_value
FROM both_values WHERE v.stored IS DISTINCT FROM v.sent
