WITH refetches AS (
    SELECT file_path, lag(file_path) OVER (
        PARTITION BY city_slug, split_part(file_path, '/', -1) ORDER BY file_path
    ) AS replaces
    FROM exports QUALIFY replaces IS NOT NULL
),
copies AS (
    SELECT file_path, line_text, row_number() OVER (PARTITION BY file_path, line_text) AS copy_no
    FROM export_records
),
counted AS (
    SELECT *,
        (SELECT count(*) FROM copies c WHERE c.file_path = r.file_path) AS new_records,
        (SELECT count(*) FROM copies c WHERE c.file_path = r.replaces) AS old_records,
        (
            SELECT count(*) FROM copies a JOIN copies b USING (line_text, copy_no)
            WHERE a.file_path = r.file_path AND b.file_path = r.replaces
        ) AS kept
    FROM refetches r
)
SELECT file_path, replaces, kept, new_records - kept AS added, old_records - kept AS removed
FROM counted
