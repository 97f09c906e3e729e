SELECT postcode,
       coalesce([b FOR b IN ['critical', 'high', 'medium', 'low', 'unknown'] IF b IN found][1], 'none')
           AS erosion_risk,
       coalesce([b FOR b IN ['high', 'medium', 'low', 'unknown', 'critical'] IF b IN found][1], 'none')
           AS legacy_risk
FROM (SELECT postcode, list(erosion_risk) AS found FROM ({{postcode_erosion_zones}}) GROUP BY 1)
