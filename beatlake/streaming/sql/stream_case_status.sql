SELECT case_number, count(DISTINCT updated_on) OVER whole_case AS edits,
    min(updated_on) OVER whole_case AS first_update, updated_on AS last_update, primary_type, arrest,
    min(updated_on) FILTER (arrest) OVER whole_case AS first_arrest
FROM updates_a WHERE case_number IS NOT NULL AND updated_on IS NOT NULL
WINDOW whole_case AS (PARTITION BY case_number)
QUALIFY row_number() OVER (
    whole_case ORDER BY updated_on DESC, primary_type DESC NULLS LAST, arrest DESC NULLS LAST
) = 1
