WITH sales AS ({{sales_with_district}}),
months AS (SELECT postcode_district, year, month, count(*) AS month_count FROM sales GROUP BY ALL)
SELECT m.postcode_district, m.year, m.month, month_count, count(*) AS rolling_count,
       median(price) AS rolling_median
FROM months m
JOIN sales s ON s.postcode_district = m.postcode_district
            AND (m.year - s.year) * 12 + m.month - s.month BETWEEN 0 AND 11
GROUP BY ALL
