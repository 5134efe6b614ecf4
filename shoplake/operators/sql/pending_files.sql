-- Source files not yet in the landed listing.
SELECT file_name FROM (SELECT file_name FROM shop_events UNION SELECT file_name FROM event_lines)
WHERE file_name NOT IN (SELECT file_name FROM landed_files)
