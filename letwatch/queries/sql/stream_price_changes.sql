-- uses: price_changes
SELECT * FROM price_changes
