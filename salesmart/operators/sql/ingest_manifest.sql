SELECT file_name, regexp_replace(lower(left(file_name, length(file_name) - 4)), '[^a-z0-9_]', '_', 'g') AS table_name
FROM (SELECT DISTINCT file_name FROM landing_line)
WHERE NOT contains(file_name, '/') AND suffix(file_name, '.csv')
