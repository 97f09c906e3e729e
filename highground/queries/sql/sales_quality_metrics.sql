WITH records AS (FROM price_paid)
FROM ({{faults_by_file}})
