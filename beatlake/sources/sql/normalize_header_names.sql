WITH named AS (
    SELECT *, replace(lower(raw_name), ' ', '_') AS normal_name FROM header_fields WHERE raw_name <> ''
)
SELECT city_slug, raw_name, normal_name, count(DISTINCT file_path) AS exports,
    min(position) AS first_position, max(position) AS last_position,
    bool_or(EXISTS (
        FROM named other
        WHERE other.file_path = named.file_path AND other.normal_name = named.normal_name
            AND other.position <> named.position
    )) AS clashes
FROM named GROUP BY city_slug, raw_name, normal_name
