SELECT upper(regexp_replace(pcds, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS postcode, lat, lon
FROM postcode_directory
