FROM ({{postcode_flood_risk}}) JOIN ({{postcode_erosion_risk}}) USING (postcode)
