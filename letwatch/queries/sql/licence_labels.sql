-- uses: listing_facts
SELECT
    listing_id,
    snapshot_date,
    CASE WHEN coalesce(licence, '') = '' THEN '—' ELSE left(
        joined.replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;')
            .replace('"', '&quot;').replace('''', '&#x27;'),
        90
    ) END AS licence_label
FROM (
    SELECT
        *,
        coalesce(array_to_string(
            [p FOR p IN string_split(licence, '<br />')
                IF p <> '' AND NOT contains(p, 'registration number')],
            ' · '
        ), '') AS joined
    FROM listing_facts
)
