-- The rows of `records`, with the missing-value tokens turned into nulls.
SELECT if(COLUMNS(*)::VARCHAR IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'),
          NULL, COLUMNS(*))
FROM records
