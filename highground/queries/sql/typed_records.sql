-- The rows of `records` with their parsed and normalised values, and whether each is a valid sale.
WITH stripped AS (
    SELECT *,
           regexp_replace(COLUMNS('^(price|date_of_transfer|postcode|property_type|town_city|county)$'),
                          '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS "bare_\1"
    FROM ({{records_with_nulls}})
), parsed AS (
    SELECT *,
           if(regexp_full_match(bare_price, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'),
              try_cast(bare_price AS DOUBLE), NULL) AS amount,
           if(regexp_full_match(bare_date_of_transfer, '\d{4}-\d\d-\d\d([ T]\d\d:\d\d(:\d\d)?)?'),
              try_strptime(replace(bare_date_of_transfer, 'T', ' '),
                           ['%Y-%m-%d', '%Y-%m-%d %H:%M', '%Y-%m-%d %H:%M:%S']), NULL) AS moment,
           array_to_string([upper(run[1]) || lower(run[2:])
                            FOR run IN regexp_extract_all(bare_town_city, '\pL+|\PL+')], '') AS town,
           array_to_string([upper(run[1]) || lower(run[2:])
                            FOR run IN regexp_extract_all(bare_county, '\pL+|\PL+')], '') AS shire
    FROM stripped
)
SELECT * REPLACE (try_cast(trunc(amount) AS BIGINT) AS price, moment AS date_of_transfer,
                  upper(bare_postcode) AS postcode, upper(bare_property_type) AS property_type,
                  if(bare_town_city = '', '', town) AS town_city,
                  if(bare_county = '', '', shire) AS county),
       year(moment)::INT AS year, month(moment)::INT AS month,
       coalesce(postcode IS NOT NULL AND ppd_category = 'A' AND amount > 0 AND amount < 1e15
                AND moment IS NOT NULL, false) AS valid
FROM parsed
