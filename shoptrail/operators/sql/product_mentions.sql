-- One row per log row, rule and position in the cleaned product lists. As in Java, a closing
-- bracket also counts as the end of the text when one line break follows it.
WITH lists AS (
    SELECT * EXCLUDE (productCode, productName),
        list_transform([productCode, productName], lambda sent: string_split(regexp_replace(
            regexp_replace(sent, '[^"],+|,+[^"]', '', 'g'), '^\[|\](\r\n|\r|\n)?$|"', '\1', 'g'), ',')) AS pair,
        productCode IS NOT NULL AND productName IS NOT NULL AS has_both
    FROM {{selected_logs}}
)
SELECT * EXCLUDE (pair, has_both),
    unnest(CASE WHEN has_both THEN pair[1] ELSE [NULL] END) AS productCode,
    unnest(CASE WHEN has_both THEN pair[2] ELSE [NULL] END) AS productName
FROM lists
