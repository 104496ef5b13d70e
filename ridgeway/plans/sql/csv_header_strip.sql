-- Raw CSV lines that are not copies of their file's header (line 0), CR-insensitive.
WITH lines AS (
  SELECT source_file, line_no, line FROM trip_csv_lines
  UNION ALL
  SELECT source_file, line_no, line FROM card_csv_lines
),
headers AS (
  SELECT source_file, regexp_replace(line, '\r$', '') AS header FROM lines WHERE line_no = 0
)
SELECT l.source_file, l.line_no, l.line
FROM lines l
LEFT JOIN headers h
  ON l.source_file = h.source_file AND regexp_replace(l.line, '\r$', '') = h.header
WHERE h.header IS NULL;
