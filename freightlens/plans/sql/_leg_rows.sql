-- Loadable rows with stripped centre codes; rows equal in every cleaned column but those on arrival count once.
SELECT * REPLACE (trim(source_center, {{whitespace}}) AS source_center, trim(destination_center, {{whitespace}}) AS destination_center)
FROM ({{accepted_rows}}) a
QUALIFY row_number() OVER (PARTITION BY {{trip_fields}} ORDER BY ingest_seq) = 1
