-- Sheet names to station names: '(시간별)' removed, edge white space stripped.
SELECT sheet, regexp_replace(replace(sheet, '(시간별)', ''), '^[\s\x{00A0}\x{3000}\x{2000}-\x{200A}\x{FEFF}]+|[\s\x{00A0}\x{3000}\x{2000}-\x{200A}\x{FEFF}]+$', '', 'g') AS station_name
FROM (SELECT DISTINCT sheet FROM sheet_cells)
