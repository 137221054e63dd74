-- The report tables as incidents. `copies` is the number of equal rows behind each.
twelve_hour_dates AS (
    SELECT text, try_strptime(text, '%m/%d/%Y %I:%M:%S %p') AS time
    FROM (
        SELECT date_text AS text FROM reports_a
        UNION SELECT date_text FROM updates_a
        UNION SELECT date_occ FROM reports_b
        UNION SELECT date_rptd FROM reports_b
    )
    WHERE regexp_full_match(text, '(?i)\d\d?/\d\d?/\d{4} (0?[1-9]|1[0-2]):\d\d?:\d\d? [AP]M')
        AND year(time) > 0
),
short_dates AS (
    SELECT text, try_strptime(regexp_replace(text, '-(\d\d)$', '-20\1'), '%d-%b-%Y') AS time
    FROM (SELECT go_report_date AS text FROM reports_c UNION SELECT clearance_date FROM reports_c)
    WHERE regexp_full_match(text, '\d\d?-[A-Za-z]{3}-\d\d') AND time IS NOT NULL
),
dated_a AS (
    SELECT d.time, r.* EXCLUDE (date_text)
    FROM reports_a r JOIN twelve_hour_dates d ON d.text = r.date_text
),
dated_b AS (
    SELECT d.time, r.* EXCLUDE (date_occ)
    FROM reports_b r JOIN twelve_hour_dates d ON d.text = r.date_occ
),
dated_c AS (
    SELECT d.time, r.* EXCLUDE (go_report_date)
    FROM reports_c r JOIN short_dates d ON d.text = r.go_report_date
),
incidents_a AS (SELECT *, count(*) AS copies FROM dated_a GROUP BY ALL),
incidents_b AS (SELECT *, count(*) AS copies FROM dated_b GROUP BY ALL),
incidents_c AS (SELECT *, count(*) AS copies FROM dated_c GROUP BY ALL),
cities (city, city_slug, first_year, last_year) AS (
    VALUES
        ('Arvenport', 'arvenport', 2001, 2021),
        ('Bel Tarrow', 'bel_tarrow', 2010, 2021),
        ('Corvanth', 'corvanth', 2015, 2018)
),
listed_days AS (
    SELECT city, unnest(generate_series(
        make_date(first_year, 1, 1), make_date(last_year, 12, 31), INTERVAL 1 DAY
    ))::DATE AS on_day
    FROM cities
),
listed_months AS (
    SELECT city, on_day::TIMESTAMP AS trunc_to_mon FROM listed_days WHERE day(on_day) = 1
),
common_fields AS (
    SELECT 'Arvenport' AS city, time, copies, case_number AS id, block AS address,
        primary_type AS type, description, arrest::VARCHAR AS status, beat AS area,
        9999 AS victim_age, location_description AS location, latitude, longitude, domestic,
        arrest, report_year, (hour(time) * 100 + minute(time))::INT AS clock
    FROM incidents_a
    UNION ALL BY NAME
    SELECT 'Bel Tarrow' AS city, time, copies, dr_no::VARCHAR AS id, address,
        crm_cd_desc AS type, crm_cd_desc AS description, status_desc AS status,
        rpt_dist_no::VARCHAR AS area, vict_age AS victim_age, premis_desc AS location,
        lat AS latitude, lon AS longitude, weapon_desc AS weapon, vict_sex AS victim_sex,
        vict_descent AS victim_descent,
        CASE WHEN time_occ BETWEEN 0 AND 2359 AND time_occ % 100 < 60 THEN time_occ END AS clock
    FROM incidents_b
    UNION ALL BY NAME
    SELECT 'Corvanth' AS city, time, copies, go_primary_key::VARCHAR AS id, go_location AS address,
        nibrs_ucr_description AS type, go_highest_offense_desc AS description,
        clearance_status AS status, go_district AS area, 9999 AS victim_age
    FROM incidents_c
),
address_words AS (
    SELECT *,
        coalesce(address, 'UNKNOWN') AS filled,
        replace(replace(replace(replace(replace(
            filled, ' NB', ''), ' EB', ''), ' WB', ''), ' SB', ''), ' SVRD', '') AS without_lanes,
        regexp_extract_all(
            if(city = 'Corvanth', without_lanes, filled), '[^\pZ\t-\r\x{85}]+'
        ) AS words
    FROM common_fields
),
address_marks AS (
    SELECT *,
        list_position([word IN ('N', 'E', 'W', 'S') FOR word IN words], true) AS direction_at,
        list_position([regexp_full_match(word, '[0-9]+') FOR word IN words], true) AS number_at
    FROM address_words
),
incidents AS (
    SELECT *,
        CASE
            WHEN city = 'Arvenport' AND len(words) < 3 THEN filled
            ELSE coalesce(array_to_string(CASE
                WHEN city = 'Arvenport' THEN words[3:]
                WHEN direction_at > 0 THEN words[direction_at + 1:]
                WHEN number_at > 0 THEN words[number_at + 1:]
                ELSE words[-1:]
            END, ' '), '')
        END AS street,
        year(time)::INT AS yr,
        month(time)::INT AS mon,
        clock // 100 AS hour_of_day,
        date_trunc('month', time)::TIMESTAMP AS trunc_to_mon,
        year(time) BETWEEN first_year AND last_year AS listed,
        lower(trim(type, ' ')) AS folded_type,
        coalesce(
            latitude <> 0 AND longitude <> 0 AND abs(latitude) <= 90 AND abs(longitude) <= 180, false
        ) AS located
    FROM address_marks JOIN cities USING (city)
),
placed_offenses AS (
    SELECT row_number() OVER (ORDER BY time, x_coordinate, y_coordinate, primary_type, beat) AS n,
        lower(primary_type) AS type, time, x_coordinate::DOUBLE AS x, y_coordinate::DOUBLE AS y, beat
    FROM incidents_a
    WHERE primary_type IS NOT NULL AND x_coordinate <> 0 AND y_coordinate <> 0
        AND abs(x_coordinate) <= 10000000 AND abs(y_coordinate) <= 10000000
),
monthly_mart AS (
    SELECT city, trunc_to_mon, count(*) AS records,
        min(nullif(victim_age, 9999)) AS youngest_victim,
        avg(nullif(victim_age, 9999)) AS avg_victim_age,
        max(nullif(victim_age, 9999)) AS oldest_victim
    FROM incidents WHERE listed GROUP BY ALL
)
