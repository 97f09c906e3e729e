-- The clean sales that have an address, with that address normalised.
FROM (
    SELECT postcode, date_of_transfer, price,
           upper(regexp_replace(coalesce(COLUMNS(['paon', 'saon', 'street']), ''),
                                '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'))
    FROM ({{clean_sales}})
)
WHERE postcode != '' AND paon != ''
