-- Each page with its list of features, which is null if the page cannot be read.
SELECT * EXCLUDE page_text, if(json_type(found) = 'ARRAY', found -> '$[*]', NULL) AS features
FROM (SELECT *, if(json_valid(page_text), page_text, NULL) -> 'features' AS found FROM flood_pages)
