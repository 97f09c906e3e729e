-- The last published record of each transaction in the change files.
WITH records AS (
    SELECT s.*, published_at FROM ({{scan_sales_csv}}) s JOIN price_paid_updates USING (line_id)
)
SELECT *, valid AND record_status != 'D' AS active,
       count(*) OVER (PARTITION BY transaction_id) AS record_count
FROM ({{typed_records}})
WHERE transaction_id IS NOT NULL AND record_status IN ('A', 'C', 'D')
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY published_at DESC, line_id DESC) = 1
