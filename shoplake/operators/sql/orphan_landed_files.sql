-- Landed objects matching no source file.
SELECT file_name, size_bytes, landed_at FROM landed_files
WHERE file_name NOT IN (SELECT file_name FROM shop_events UNION SELECT file_name FROM event_lines)
