-- Brand, or the first two space-separated words of the name.
SELECT source_id, market,
       CASE WHEN brand IS NULL OR brand = '' OR brand = 'N/A'
            THEN array_to_string(string_split(name, ' ')[1:2], ' ') ELSE brand END AS brand_filled
FROM listing_state
