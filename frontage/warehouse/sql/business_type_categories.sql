-- Every competitor's type, with its category if properties are listed under that.
SELECT business_type_name, category_name
FROM (SELECT DISTINCT lower(trim(type, ' ')) AS business_type_name FROM competitor_places WHERE type IS NOT NULL)
LEFT JOIN (SELECT * FROM type_taxonomy JOIN category_names USING (category_name)) USING (business_type_name)
