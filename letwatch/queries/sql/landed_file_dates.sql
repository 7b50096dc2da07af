SELECT 'licence_registry' AS table_name, file_id, file_name,
    CASE WHEN regexp_matches(file_name, '^[0-9]{4}_[1-4]T')
        THEN last_day(make_date(file_name[1:4]::INT, 3 * file_name[6]::INT, 1))
        ELSE last_modified::DATE
    END AS snapshot_date
FROM registry_files
UNION ALL
SELECT 'tourist_dwellings', file_id, file_name,
    CASE WHEN regexp_matches(file_name, '_(FEB|MAY|AGO|NOV)[0-9]{4}\.csv$')
        THEN make_date(
            file_name[-8:-5]::INT,
            3 * list_position(['FEB', 'MAY', 'AGO', 'NOV'], file_name[-11:-9]) - 1,
            1
        )
    END
FROM dwelling_sheets
