-- Workbooks directly in raw/, ending in .xlsx (case matters), not lock files.
SELECT path, file_name, modified_at FROM workbook_files
WHERE regexp_matches(path, '(^|/)raw/[^/]+$') AND suffix(file_name, '.xlsx') AND NOT starts_with(file_name, '~$')
