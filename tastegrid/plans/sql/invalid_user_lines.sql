WITH p AS (
  SELECT value, CASE WHEN json_valid(trim(value)) THEN CAST(trim(value) AS JSON) END AS j FROM user_lines
)
SELECT value,
       CASE WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'unparseable' ELSE 'no_user_id' END AS reason
FROM p
WHERE j IS NULL OR json_type(j) <> 'OBJECT' OR coalesce(json_type(j, '$.user_id'), '') <> 'VARCHAR'
   OR json_extract_string(j, '$.user_id') = ''
