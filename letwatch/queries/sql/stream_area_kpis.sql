-- uses: listing_kpis
SELECT * FROM listing_kpis
