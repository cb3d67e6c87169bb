WITH tv AS ({{trip_view}}),
m AS (
  UNPIVOT (
    SELECT {{missing_counts}} FROM tv
  ) ON COLUMNS(*) INTO NAME column_name VALUE missing_count
)
SELECT column_name, missing_count, 100.0 * missing_count / (SELECT count(*) FROM tv) AS missing_pct
FROM m WHERE missing_count > 0
ORDER BY missing_pct DESC, column_name
