SELECT transaction_id, postcode, date_of_transfer, price, flood_zone, erosion_risk
FROM ({{clean_sales}}) JOIN ({{postcode_hazards}}) USING (postcode)
WHERE flood_zone = 'FZ3' OR erosion_risk IN ('high', 'critical')
