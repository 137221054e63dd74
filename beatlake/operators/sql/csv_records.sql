-- The exports in csv_lines. In typed_records, `cell` maps a layout's header names to the values.
a22_names AS (
    SELECT [
        'ID', 'Case Number', 'Date', 'Block', 'IUCR', 'Primary Type', 'Description',
        'Location Description', 'Arrest', 'Domestic', 'Beat', 'District', 'Ward', 'Community Area',
        'FBI Code', 'X Coordinate', 'Y Coordinate', 'Year', 'Updated On', 'Latitude', 'Longitude',
        'Location'
    ] AS a22,
    [name FOR name IN a22 IF name NOT IN ('District', 'Community Area', 'Updated On')] AS a19
),
-- One letter per column: long, int, float, boolean, timestamp, string, or the record's date.
layouts (city_slug, layout, kinds, layout_names) AS (
    SELECT 'arvenport', 'a22', 'lsdsssssbbssiisffitffs', a22 FROM a22_names
    UNION ALL SELECT 'arvenport', 'a19', 'lsdsssssbbsisffiffs', a19 FROM a22_names
    UNION ALL SELECT 'arvenport', 'a18', 'sdsssssbbsisffiffs', a19[2:] FROM a22_names
    UNION ALL SELECT 'bel_tarrow', 'b28', 'lsdiisiiississisisssiiiissff', [
        'DR_NO', 'Date Rptd', 'DATE OCC', 'TIME OCC', 'AREA ', 'AREA NAME', 'Rpt Dist No',
        'Class 1-2', 'Crm Cd', 'Crm Cd Desc', 'Mocodes', 'Vict Age', 'Vict Sex', 'Vict Descent',
        'Premis Cd', 'Premis Desc', 'Weapon Used Cd', 'Weapon Desc', 'Status', 'Status Desc',
        'Crm Cd 1', 'Crm Cd 2', 'Crm Cd 3', 'Crm Cd 4', 'LOCATION', 'Cross Street', 'LAT', 'LON'
    ]
    UNION ALL SELECT 'corvanth', 'c13', 'lissdssssifii', [
        'GO Primary Key', 'Council District', 'GO Highest Offense Desc',
        'Highest NIBRS/UCR Offense Description', 'GO Report Date', 'GO Location',
        'Clearance Status', 'Clearance Date', 'GO District', 'GO Location Zip', 'GO Census Tract',
        'GO X Coordinate', 'GO Y Coordinate'
    ]
    UNION ALL SELECT 'dun_merrow', 'd35', 'llisssdssssffs' || repeat('f', 21), [
        'PdId', 'IncidntNum', 'Incident Code', 'Category', 'Descript', 'DayOfWeek', 'Date', 'Time',
        'PdDistrict', 'Resolution', 'Address', 'X', 'Y', 'location'
    ] || ['Zone ' || n FOR n IN range(1, 20)] || ['Risk Zones, 2016', 'OLD - Market/Dock Zone']
),
export_lines AS (
    SELECT *,
        split_part(file_path, '/', 3) AS city_slug,
        CASE city_slug
            WHEN 'arvenport' THEN CASE
                WHEN regexp_matches(file_path, '200[3-9]|2010') THEN 'a18'
                WHEN contains(file_path, '2011') THEN 'a19'
                ELSE 'a22'
            END
            WHEN 'bel_tarrow' THEN 'b28'
            WHEN 'corvanth' THEN 'c13'
            ELSE if(contains(file_path, 'Present'), NULL, 'd35')
        END AS layout,
        line_no = min(line_no) OVER (PARTITION BY file_path) AS is_header,
        regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*[^,]*|[^,]*)', 1) AS raw_fields
    FROM csv_lines
    WHERE regexp_full_match(
        file_path, '(?s)raw/csv/(arvenport|bel_tarrow|corvanth|dun_merrow)/.*\.csv'
    )
),
split_lines AS (
    SELECT *,
        [
            if(raw[1] = '"', replace(regexp_extract(raw, '^"((?:[^"]|"")*)', 1), '""', '"'), raw)
            FOR raw IN raw_fields
        ] AS fields,
        regexp_full_match(raw_fields[-1], '"(?:[^"]|"")*') AS open_quote
    FROM export_lines
),
exports AS (
    SELECT file_path, city_slug, layout, fields AS header FROM split_lines WHERE is_header
),
header_fields AS (
    SELECT file_path, city_slug, generate_subscripts(header, 1)::INT AS position,
        unnest(header) AS raw_name
    FROM exports
),
export_records AS (
    SELECT *, (row_number() OVER (PARTITION BY file_path ORDER BY line_no))::INT AS record_no
    FROM split_lines WHERE NOT is_header AND trim(line_text, ' ') <> ''
),
cell_texts AS (
    SELECT file_path, line_no, city_slug, position, layout_names[position] AS name,
        kinds[position] AS kind, nullif(fields[position], '') AS text
    FROM export_records
    JOIN (SELECT *, generate_subscripts(layout_names, 1) AS position FROM layouts)
        USING (city_slug, layout)
),
cells AS (
    SELECT *,
        CASE
            WHEN kind NOT IN ('d', 't') OR contains(text, '/0000') THEN NULL
            WHEN city_slug = 'corvanth' THEN if(
                regexp_full_match(text, '\d\d?-[A-Za-z]{3}-\d\d'),
                try_strptime(regexp_replace(text, '-(\d\d)$', '-20\1'), '%d-%b-%Y'), NULL)
            WHEN city_slug = 'dun_merrow' THEN if(
                regexp_full_match(text, '\d\d?/\d\d?/\d{4}'), try_strptime(text, '%m/%d/%Y'), NULL)
            WHEN regexp_full_match(text, '(?i)\d\d?/\d\d?/\d{4} (0?[1-9]|1[0-2]):\d\d?:\d\d? [AP]M')
                THEN try_strptime(text, '%m/%d/%Y %I:%M:%S %p')
        END AS cell_time,
        CASE
            WHEN kind IN ('s', 'd') THEN text
            WHEN kind = 't' THEN cell_time::VARCHAR
            WHEN kind = 'b' AND lower(text) IN ('true', 'false') THEN lower(text)
            WHEN kind = 'i' AND regexp_full_match(text, '[+-]?\d+') THEN try_cast(text AS INT)::VARCHAR
            WHEN kind = 'l' AND regexp_full_match(text, '[+-]?\d+')
                THEN try_cast(text AS BIGINT)::VARCHAR
            WHEN kind = 'f' AND regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                THEN (try_cast(text AS FLOAT) + 0)::VARCHAR
        END AS value
    FROM cell_texts
),
typed_records AS (
    SELECT *,
        coalesce(cell['Case Number'], cell['DR_NO'], cell['GO Primary Key']) AS id,
        coalesce(cell['Block'], cell['LOCATION'], cell['GO Location']) AS address,
        coalesce(
            cell['Primary Type'], cell['Crm Cd Desc'], cell['Highest NIBRS/UCR Offense Description']
        ) AS type,
        coalesce(cell['Description'], cell['Crm Cd Desc'], cell['GO Highest Offense Desc'])
            AS description,
        coalesce(cell['Beat'], cell['Rpt Dist No'], cell['GO District']) AS area
    FROM export_records JOIN (
        SELECT file_path, line_no,
            map_from_entries(list((name, value) ORDER BY position)) AS cell,
            max(text) FILTER (kind = 'd') AS date_text,
            max(cell_time) FILTER (kind = 'd') AS time,
            list(name || '=' || value ORDER BY name) FILTER (kind <> 'd' AND value IS NOT NULL)
                AS content,
            count(value) AS filled_cells,
            min(position) FILTER (text IS NOT NULL AND value IS NULL) AS first_unfit
        FROM cells GROUP BY ALL
    ) USING (file_path, line_no)
)
