-- uses: listing_facts
SELECT * FROM listing_facts WHERE snapshot_date = (SELECT max(snapshot_date) FROM listing_facts)
