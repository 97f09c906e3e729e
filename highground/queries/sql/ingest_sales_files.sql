WITH records AS (SELECT *, file_name AS source_file FROM ({{scan_sales_csv}})),
lines AS (SELECT file_name AS source_file, count(*) AS lines_read FROM price_paid_updates GROUP BY 1),
kept AS (
    SELECT source_file, count(*) AS rows_out
    FROM ({{typed_records}})
    WHERE valid AND record_status = 'A'
    GROUP BY 1
)
SELECT source_file AS file_name, lines_read, lines_read - coalesce(rows_in, 0) AS lines_skipped,
       coalesce(COLUMNS('^(rows|null|zero|bad)_'), 0)
FROM lines LEFT JOIN ({{faults_by_file}}) USING (source_file) LEFT JOIN kept USING (source_file)
