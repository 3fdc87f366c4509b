-- include _enrich.sql
SELECT "partition", "offset", key,
       CASE WHEN ok THEN '{' || concat_ws(',',
           CASE WHEN title IS NOT NULL THEN '"title":' || to_json(title) END,
           CASE WHEN "firstName" IS NOT NULL THEN '"firstName":' || to_json("firstName") END,
           CASE WHEN "lastName" IS NOT NULL THEN '"lastName":' || to_json("lastName") END) || '}' END AS value
FROM enriched
